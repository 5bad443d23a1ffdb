-- Sample and gene pairs measured more than once, with the spread of their values.
SELECT patient_id, gene, COUNT(*) AS row_count, COUNT(DISTINCT expression) AS distinct_values,
    MIN(CASE WHEN NOT isnan(expression) THEN expression END) AS min_expression,
    MAX(CASE WHEN NOT isnan(expression) THEN expression END) AS max_expression
FROM gene_expression
WHERE patient_id IS NOT NULL AND gene IS NOT NULL
GROUP BY patient_id, gene
HAVING COUNT(*) > 1
