-- Every raw stage value with both simplified forms and its distinct samples.
SELECT cancer_stage,
    CASE WHEN cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
         WHEN cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
         WHEN cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III'
         ELSE cancer_stage END AS simplified_stage,
    CASE WHEN cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
         WHEN cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
         WHEN cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III'
         WHEN cancer_stage = 'Stage IV' THEN 'Stage IV'
         ELSE 'Unknown' END AS stage_group,
    COUNT(DISTINCT patient_id) AS sample_count
FROM phenotype
GROUP BY cancer_stage
