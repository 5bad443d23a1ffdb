-- Per gene symbol: rows, samples, NULL and NaN counts, moments of the valid values.
WITH a AS (
    SELECT m.gene_name, e.patient_id, e.expression,
        CASE WHEN NOT isnan(e.expression) THEN e.expression END AS v
    FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id
    WHERE m.gene_name IS NOT NULL
)
SELECT gene_name, COUNT(*) AS row_count, COUNT(DISTINCT patient_id) AS sample_count,
    COUNT(*) FILTER (WHERE expression IS NULL) AS null_count,
    COUNT(*) FILTER (WHERE isnan(expression)) AS nan_count,
    AVG(v) AS mean_expression, STDDEV_SAMP(v) AS sd_expression, MIN(v) AS min_expression, MAX(v) AS max_expression
FROM a GROUP BY gene_name
