-- Gene ids of the expression table that match no lookup row, with their volume.
SELECT gene, COUNT(*) AS row_count, COUNT(DISTINCT patient_id) AS sample_count
FROM gene_expression e
WHERE gene IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gene_map m WHERE m.gene_id = e.gene)
GROUP BY gene
