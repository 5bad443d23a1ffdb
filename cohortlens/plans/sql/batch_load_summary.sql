-- Per delivery batch: volume, samples, load window, late rows and exact repeats.
WITH b AS (
    SELECT batch_id, COUNT(*) AS row_count, COUNT(DISTINCT patient_id) AS sample_count,
        MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
    FROM gene_expression GROUP BY batch_id
),
late AS (
    SELECT e.batch_id, COUNT(*) FILTER (WHERE e.loaded_at > b.first_loaded_at + INTERVAL 7 DAY) AS late_rows
    FROM gene_expression e JOIN b ON e.batch_id = b.batch_id GROUP BY e.batch_id
),
d AS (
    SELECT batch_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM gene_expression) GROUP BY batch_id
)
SELECT b.batch_id, b.row_count, b.sample_count, b.first_loaded_at, b.last_loaded_at, late.late_rows,
    b.row_count - d.distinct_rows AS repeated_rows
FROM b JOIN late ON b.batch_id = late.batch_id JOIN d ON b.batch_id = d.batch_id
