-- Every row of the gene_expression delivery, in table column order.
SELECT patient_id, gene, expression, batch_id, loaded_at FROM gene_expression
