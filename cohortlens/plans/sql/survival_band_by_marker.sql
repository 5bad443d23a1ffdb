-- Distinct samples per survival band, vital status and raw CD8A value.
SELECT
    CASE WHEN s.survival_time < 1825 THEN 'low_survival'
         WHEN s.survival_time BETWEEN 1825 AND 3650 THEN 'mid_survival'
         ELSE 'great_survival' END AS stratified_survival,
    s.survival_status,
    e.expression,
    COUNT(DISTINCT e.patient_id) AS patient_count
FROM gene_expression e
JOIN gene_map m ON e.gene = m.gene_id
JOIN survival s ON e.patient_id = s.patient_id
WHERE m.gene_name = 'CD8A'
GROUP BY 1, 2, 3
