-- Wide per-sample matrix of the twelve signature genes (largest value of each).
SELECT e.patient_id,
        MAX(CASE WHEN m.gene_name = 'CD8A' THEN e.expression END) AS cd8a_expression,
        MAX(CASE WHEN m.gene_name = 'IFNG' THEN e.expression END) AS ifng_expression,
        MAX(CASE WHEN m.gene_name = 'GZMB' THEN e.expression END) AS gzmb_expression,
        MAX(CASE WHEN m.gene_name = 'PRF1' THEN e.expression END) AS prf1_expression,
        MAX(CASE WHEN m.gene_name = 'PDCD1' THEN e.expression END) AS pdcd1_expression,
        MAX(CASE WHEN m.gene_name = 'CD274' THEN e.expression END) AS cd274_expression,
        MAX(CASE WHEN m.gene_name = 'CTLA4' THEN e.expression END) AS ctla4_expression,
        MAX(CASE WHEN m.gene_name = 'LAG3' THEN e.expression END) AS lag3_expression,
        MAX(CASE WHEN m.gene_name = 'TIGIT' THEN e.expression END) AS tigit_expression,
        MAX(CASE WHEN m.gene_name = 'TOX' THEN e.expression END) AS tox_expression,
        MAX(CASE WHEN m.gene_name = 'EOMES' THEN e.expression END) AS eomes_expression,
        MAX(CASE WHEN m.gene_name = 'HAVCR2' THEN e.expression END) AS havcr2_expression
    FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id
    WHERE e.patient_id IS NOT NULL AND m.gene_name IN ('CD8A', 'IFNG', 'GZMB', 'PRF1', 'PDCD1', 'CD274', 'CTLA4', 'LAG3', 'TIGIT', 'TOX', 'EOMES', 'HAVCR2')
    GROUP BY e.patient_id
