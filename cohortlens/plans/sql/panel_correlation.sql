-- Pearson correlation across samples for every pair of signature genes.
WITH mm AS (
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
),
pairs AS (
    SELECT 'CD274' AS gene_a, 'CD8A' AS gene_b, cd274_expression AS x, cd8a_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'CTLA4' AS gene_b, cd274_expression AS x, ctla4_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'EOMES' AS gene_b, cd274_expression AS x, eomes_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'GZMB' AS gene_b, cd274_expression AS x, gzmb_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'HAVCR2' AS gene_b, cd274_expression AS x, havcr2_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'IFNG' AS gene_b, cd274_expression AS x, ifng_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'LAG3' AS gene_b, cd274_expression AS x, lag3_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'PDCD1' AS gene_b, cd274_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'PRF1' AS gene_b, cd274_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'TIGIT' AS gene_b, cd274_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'CD274' AS gene_a, 'TOX' AS gene_b, cd274_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'CTLA4' AS gene_b, cd8a_expression AS x, ctla4_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'EOMES' AS gene_b, cd8a_expression AS x, eomes_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'GZMB' AS gene_b, cd8a_expression AS x, gzmb_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'HAVCR2' AS gene_b, cd8a_expression AS x, havcr2_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'IFNG' AS gene_b, cd8a_expression AS x, ifng_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'LAG3' AS gene_b, cd8a_expression AS x, lag3_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'PDCD1' AS gene_b, cd8a_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'PRF1' AS gene_b, cd8a_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'TIGIT' AS gene_b, cd8a_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'CD8A' AS gene_a, 'TOX' AS gene_b, cd8a_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'EOMES' AS gene_b, ctla4_expression AS x, eomes_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'GZMB' AS gene_b, ctla4_expression AS x, gzmb_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'HAVCR2' AS gene_b, ctla4_expression AS x, havcr2_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'IFNG' AS gene_b, ctla4_expression AS x, ifng_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'LAG3' AS gene_b, ctla4_expression AS x, lag3_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'PDCD1' AS gene_b, ctla4_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'PRF1' AS gene_b, ctla4_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'TIGIT' AS gene_b, ctla4_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'CTLA4' AS gene_a, 'TOX' AS gene_b, ctla4_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'GZMB' AS gene_b, eomes_expression AS x, gzmb_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'HAVCR2' AS gene_b, eomes_expression AS x, havcr2_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'IFNG' AS gene_b, eomes_expression AS x, ifng_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'LAG3' AS gene_b, eomes_expression AS x, lag3_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'PDCD1' AS gene_b, eomes_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'PRF1' AS gene_b, eomes_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'TIGIT' AS gene_b, eomes_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'EOMES' AS gene_a, 'TOX' AS gene_b, eomes_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'GZMB' AS gene_a, 'HAVCR2' AS gene_b, gzmb_expression AS x, havcr2_expression AS y FROM mm
    UNION ALL
    SELECT 'GZMB' AS gene_a, 'IFNG' AS gene_b, gzmb_expression AS x, ifng_expression AS y FROM mm
    UNION ALL
    SELECT 'GZMB' AS gene_a, 'LAG3' AS gene_b, gzmb_expression AS x, lag3_expression AS y FROM mm
    UNION ALL
    SELECT 'GZMB' AS gene_a, 'PDCD1' AS gene_b, gzmb_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'GZMB' AS gene_a, 'PRF1' AS gene_b, gzmb_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'GZMB' AS gene_a, 'TIGIT' AS gene_b, gzmb_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'GZMB' AS gene_a, 'TOX' AS gene_b, gzmb_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'HAVCR2' AS gene_a, 'IFNG' AS gene_b, havcr2_expression AS x, ifng_expression AS y FROM mm
    UNION ALL
    SELECT 'HAVCR2' AS gene_a, 'LAG3' AS gene_b, havcr2_expression AS x, lag3_expression AS y FROM mm
    UNION ALL
    SELECT 'HAVCR2' AS gene_a, 'PDCD1' AS gene_b, havcr2_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'HAVCR2' AS gene_a, 'PRF1' AS gene_b, havcr2_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'HAVCR2' AS gene_a, 'TIGIT' AS gene_b, havcr2_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'HAVCR2' AS gene_a, 'TOX' AS gene_b, havcr2_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'IFNG' AS gene_a, 'LAG3' AS gene_b, ifng_expression AS x, lag3_expression AS y FROM mm
    UNION ALL
    SELECT 'IFNG' AS gene_a, 'PDCD1' AS gene_b, ifng_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'IFNG' AS gene_a, 'PRF1' AS gene_b, ifng_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'IFNG' AS gene_a, 'TIGIT' AS gene_b, ifng_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'IFNG' AS gene_a, 'TOX' AS gene_b, ifng_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'LAG3' AS gene_a, 'PDCD1' AS gene_b, lag3_expression AS x, pdcd1_expression AS y FROM mm
    UNION ALL
    SELECT 'LAG3' AS gene_a, 'PRF1' AS gene_b, lag3_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'LAG3' AS gene_a, 'TIGIT' AS gene_b, lag3_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'LAG3' AS gene_a, 'TOX' AS gene_b, lag3_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'PDCD1' AS gene_a, 'PRF1' AS gene_b, pdcd1_expression AS x, prf1_expression AS y FROM mm
    UNION ALL
    SELECT 'PDCD1' AS gene_a, 'TIGIT' AS gene_b, pdcd1_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'PDCD1' AS gene_a, 'TOX' AS gene_b, pdcd1_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'PRF1' AS gene_a, 'TIGIT' AS gene_b, prf1_expression AS x, tigit_expression AS y FROM mm
    UNION ALL
    SELECT 'PRF1' AS gene_a, 'TOX' AS gene_b, prf1_expression AS x, tox_expression AS y FROM mm
    UNION ALL
    SELECT 'TIGIT' AS gene_a, 'TOX' AS gene_b, tigit_expression AS x, tox_expression AS y FROM mm
),
valid AS (
    SELECT gene_a, gene_b,
        CASE WHEN x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) THEN x END AS x,
        CASE WHEN x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) THEN y END AS y
    FROM pairs
),
stats AS (
    SELECT gene_a, gene_b, COUNT(x) AS pair_count, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy
    FROM valid GROUP BY gene_a, gene_b
)
SELECT gene_a, gene_b, pair_count,
    CASE WHEN pair_count >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS correlation
FROM stats
