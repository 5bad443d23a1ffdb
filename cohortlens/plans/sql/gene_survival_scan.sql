-- Per gene: mortality among samples in its bottom versus top tertile.
WITH t AS (
    SELECT gene_name, patient_id, expression,
        CAST(NTILE(3) OVER (PARTITION BY gene_name ORDER BY expression, patient_id) AS INTEGER) AS tertile
    FROM (
        SELECT m.gene_name, e.patient_id, MAX(e.expression) AS expression
        FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id
        WHERE e.expression IS NOT NULL AND NOT isnan(e.expression) AND e.patient_id IS NOT NULL AND m.gene_name IS NOT NULL
        GROUP BY m.gene_name, e.patient_id
    )
),
j AS (SELECT t.gene_name, t.tertile, s.survival_status FROM t JOIN survival s ON t.patient_id = s.patient_id),
g AS (
    SELECT gene_name,
        COUNT(*) FILTER (WHERE tertile = 1) AS low_n,
        COUNT(*) FILTER (WHERE tertile = 3) AS high_n,
        CAST(COUNT(*) FILTER (WHERE tertile = 1 AND survival_status = 1) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE tertile = 1), 0) AS low_mortality,
        CAST(COUNT(*) FILTER (WHERE tertile = 3 AND survival_status = 1) AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE tertile = 3), 0) AS high_mortality
    FROM j GROUP BY gene_name
)
SELECT gene_name, low_n, high_n, low_mortality, high_mortality, high_mortality - low_mortality AS mortality_difference FROM g
