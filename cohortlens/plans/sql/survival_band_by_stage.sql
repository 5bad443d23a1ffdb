-- Joined clinical rows per survival band and simplified stage.
SELECT
    CASE WHEN s.survival_time < 1825 THEN 'low_survival'
         WHEN s.survival_time BETWEEN 1825 AND 3650 THEN 'mid_survival'
         ELSE 'great_survival' END AS stratified_survival,
    CASE WHEN p.cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
         WHEN p.cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
         WHEN p.cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III'
         ELSE p.cancer_stage END AS simplified_stage,
    COUNT(*) AS patient_count
FROM phenotype p
JOIN survival s ON p.patient_id = s.patient_id
WHERE p.cancer_stage IS NOT NULL AND p.cancer_stage <> ''
GROUP BY 1, 2
