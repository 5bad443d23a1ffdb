-- Per gene symbol and sample: the sample's tertile of that gene across the cohort.
SELECT gene_name, patient_id, expression,
        CAST(NTILE(3) OVER (PARTITION BY gene_name ORDER BY expression, patient_id) AS INTEGER) AS tertile
    FROM (
        SELECT m.gene_name, e.patient_id, MAX(e.expression) AS expression
        FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id
        WHERE e.expression IS NOT NULL AND NOT isnan(e.expression) AND e.patient_id IS NOT NULL AND m.gene_name IS NOT NULL
        GROUP BY m.gene_name, e.patient_id
    )
