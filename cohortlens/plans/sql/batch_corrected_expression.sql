-- Every measurement less the shift of its batch, as the re-run reference sample shows it.
WITH means AS (
    SELECT gene, batch_id, AVG(expression) AS m FROM gene_expression
    WHERE patient_id = 'P-QC-0000000-01A' AND gene IS NOT NULL AND isfinite(expression) AND expression <> -9.9658
    GROUP BY gene, batch_id
),
bases AS (SELECT gene, AVG(m) AS base FROM means GROUP BY gene HAVING COUNT(*) >= 2),
shifts AS (SELECT batch_id, MEDIAN(m - base) AS shift FROM means JOIN bases USING (gene) GROUP BY batch_id)
SELECT e.gene, e.patient_id, e.expression, e.batch_id, e.loaded_at,
    CASE WHEN shift IS NULL THEN NULL WHEN e.expression = -9.9658 THEN e.expression
         ELSE e.expression - shift END AS corrected_expression
FROM gene_expression e LEFT JOIN shifts ON e.batch_id = shifts.batch_id
