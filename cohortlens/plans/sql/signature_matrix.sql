-- Per-sample mean expression of each signature gene set over rows, and mapped rows.
SELECT e.patient_id,
        AVG(CASE WHEN m.gene_name IN ('CD8A', 'GZMB', 'IFNG', 'PRF1') THEN e.expression END) AS immune_activation_strength,
        AVG(CASE WHEN m.gene_name IN ('PDCD1', 'CD274', 'CTLA4', 'LAG3', 'TIGIT') THEN e.expression END) AS immune_checkpoint_suppression_strength,
        AVG(CASE WHEN m.gene_name IN ('TOX', 'EOMES', 'HAVCR2') THEN e.expression END) AS immune_exhaustion_pressure,
        COUNT(*) AS measured_rows
    FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id
    WHERE e.patient_id IS NOT NULL
    GROUP BY e.patient_id
