-- Mean activation, suppression and exhaustion signature per simplified stage.
WITH sig AS (
    SELECT e.patient_id,
        AVG(CASE WHEN m.gene_name IN ('CD8A', 'GZMB', 'IFNG', 'PRF1') THEN e.expression END) AS immune_activation_strength,
        AVG(CASE WHEN m.gene_name IN ('PDCD1', 'CD274', 'CTLA4', 'LAG3', 'TIGIT') THEN e.expression END) AS immune_checkpoint_suppression_strength,
        AVG(CASE WHEN m.gene_name IN ('TOX', 'EOMES', 'HAVCR2') THEN e.expression END) AS immune_exhaustion_pressure,
        COUNT(*) AS measured_rows
    FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id
    WHERE e.patient_id IS NOT NULL
    GROUP BY e.patient_id
),
stages AS (
    SELECT DISTINCT patient_id, cancer_stage FROM phenotype WHERE cancer_stage IS NOT NULL AND cancer_stage <> ''
)
SELECT CASE WHEN st.cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
         WHEN st.cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
         WHEN st.cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III'
         ELSE st.cancer_stage END AS simplified_stage,
    COUNT(DISTINCT s.patient_id) AS sample_count,
    AVG(s.immune_activation_strength) AS mean_activation,
    AVG(s.immune_checkpoint_suppression_strength) AS mean_suppression,
    AVG(s.immune_exhaustion_pressure) AS mean_exhaustion
FROM sig s JOIN stages st ON s.patient_id = st.patient_id
GROUP BY 1
