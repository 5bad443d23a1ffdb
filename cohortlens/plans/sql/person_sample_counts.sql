-- Distinct samples and measurement rows per person (12-character id prefix).
SELECT substr(patient_id, 1, 12) AS person_id, COUNT(DISTINCT patient_id) AS sample_count, COUNT(*) AS measurement_rows
FROM gene_expression WHERE patient_id IS NOT NULL GROUP BY 1
