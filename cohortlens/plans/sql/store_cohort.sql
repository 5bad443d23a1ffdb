-- Rows stored for each cohort table after one load.
SELECT 'gene_expression' AS table_name, COUNT(*) AS row_count FROM gene_expression
UNION ALL SELECT 'phenotype', COUNT(*) FROM phenotype
UNION ALL SELECT 'survival', COUNT(*) FROM survival
UNION ALL SELECT 'gene_map', COUNT(*) FROM gene_map
