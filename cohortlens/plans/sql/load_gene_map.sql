-- Every row of the gene_map delivery, in table column order.
SELECT gene_id, gene_name FROM gene_map
