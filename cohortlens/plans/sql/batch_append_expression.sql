-- Every expression row stored exactly once, as delivered.
SELECT gene, patient_id, expression, batch_id, loaded_at FROM gene_expression
