-- Per sample: which tables hold it, its measurement rows and signature genes with a value.
WITH ids AS (
    SELECT patient_id FROM gene_expression WHERE patient_id IS NOT NULL
    UNION SELECT patient_id FROM phenotype WHERE patient_id IS NOT NULL
    UNION SELECT patient_id FROM survival WHERE patient_id IS NOT NULL
),
e AS (SELECT patient_id, COUNT(*) AS n FROM gene_expression GROUP BY patient_id),
sig AS (
    SELECT e.patient_id, COUNT(DISTINCT m.gene_name) AS g
    FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id
    WHERE e.expression IS NOT NULL AND m.gene_name IN ('CD8A', 'IFNG', 'GZMB', 'PRF1', 'PDCD1', 'CD274', 'CTLA4', 'LAG3', 'TIGIT', 'TOX', 'EOMES', 'HAVCR2')
    GROUP BY e.patient_id
)
SELECT ids.patient_id,
    e.patient_id IS NOT NULL AS has_expression,
    EXISTS (SELECT 1 FROM phenotype p WHERE p.patient_id = ids.patient_id) AS has_phenotype,
    EXISTS (SELECT 1 FROM survival s WHERE s.patient_id = ids.patient_id) AS has_survival,
    CAST(COALESCE(e.n, 0) AS BIGINT) AS expression_rows,
    CAST(COALESCE(sig.g, 0) AS INTEGER) AS signature_genes
FROM ids LEFT JOIN e ON ids.patient_id = e.patient_id LEFT JOIN sig ON ids.patient_id = sig.patient_id
