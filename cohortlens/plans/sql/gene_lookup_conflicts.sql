-- Ids with several symbols and symbols with several ids in the lookup.
SELECT 'id' AS kind, gene_id AS value, COUNT(DISTINCT gene_name) AS name_count
FROM gene_map WHERE gene_name IS NOT NULL GROUP BY gene_id HAVING COUNT(DISTINCT gene_name) > 1
UNION ALL
SELECT 'symbol' AS kind, gene_name AS value, COUNT(DISTINCT gene_id) AS name_count
FROM gene_map WHERE gene_id IS NOT NULL GROUP BY gene_name HAVING COUNT(DISTINCT gene_id) > 1
