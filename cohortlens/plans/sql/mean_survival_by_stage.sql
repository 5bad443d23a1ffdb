-- Joined rows and mean survival (two places, halves away from zero) per simplified stage.
SELECT
    CASE WHEN p.cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
         WHEN p.cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
         WHEN p.cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III'
         ELSE p.cancer_stage END AS simplified_stage,
    COUNT(*) AS patient_count,
    CAST(ROUND(CAST(AVG(s.survival_time) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS avg_survival_days
FROM phenotype p
JOIN survival s ON p.patient_id = s.patient_id
WHERE p.cancer_stage IS NOT NULL AND p.cancer_stage <> ''
GROUP BY 1
