-- Rows breaking each integrity rule, per table.
SELECT 'gene_expression' AS table_name, 'null_patient_id' AS rule, COUNT(*) FILTER (WHERE patient_id IS NULL) AS bad_rows FROM gene_expression
UNION ALL SELECT 'gene_expression', 'null_gene', COUNT(*) FILTER (WHERE gene IS NULL) FROM gene_expression
UNION ALL SELECT 'gene_expression', 'null_expression', COUNT(*) FILTER (WHERE expression IS NULL) FROM gene_expression
UNION ALL SELECT 'gene_expression', 'nan_expression', COUNT(*) FILTER (WHERE isnan(expression)) FROM gene_expression
UNION ALL SELECT 'gene_expression', 'unmapped_gene', COUNT(*) FROM gene_expression e WHERE gene IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gene_map m WHERE m.gene_id = e.gene)
UNION ALL SELECT 'gene_expression', 'repeated_row', (SELECT COUNT(*) FROM gene_expression) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM gene_expression))
UNION ALL SELECT 'phenotype', 'null_patient_id', COUNT(*) FILTER (WHERE patient_id IS NULL) FROM phenotype
UNION ALL SELECT 'phenotype', 'repeated_patient_id', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM phenotype WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'phenotype', 'missing_stage', COUNT(*) FILTER (WHERE cancer_stage IS NULL OR cancer_stage = '') FROM phenotype
UNION ALL SELECT 'phenotype', 'age_not_above_1', COUNT(*) FILTER (WHERE age IS NULL OR age <= 1) FROM phenotype
UNION ALL SELECT 'survival', 'null_patient_id', COUNT(*) FILTER (WHERE patient_id IS NULL) FROM survival
UNION ALL SELECT 'survival', 'repeated_patient_id', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM survival WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'survival', 'null_time', COUNT(*) FILTER (WHERE survival_time IS NULL) FROM survival
UNION ALL SELECT 'survival', 'null_status', COUNT(*) FILTER (WHERE survival_status IS NULL) FROM survival
UNION ALL SELECT 'gene_map', 'repeated_gene_id', COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM gene_map WHERE gene_id IS NOT NULL GROUP BY gene_id HAVING COUNT(*) > 1)
UNION ALL SELECT 'gene_map', 'null_gene_name', COUNT(*) FILTER (WHERE gene_name IS NULL) FROM gene_map
