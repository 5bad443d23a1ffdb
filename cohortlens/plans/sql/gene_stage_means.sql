-- Mean expression of every gene symbol per simplified stage.
SELECT m.gene_name, CASE WHEN p.cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
         WHEN p.cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
         WHEN p.cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III'
         ELSE p.cancer_stage END AS simplified_stage,
    COUNT(DISTINCT e.patient_id) AS sample_count,
    AVG(CASE WHEN NOT isnan(e.expression) THEN e.expression END) AS mean_expression
FROM gene_expression e JOIN gene_map m ON e.gene = m.gene_id JOIN phenotype p ON e.patient_id = p.patient_id
WHERE m.gene_name IS NOT NULL AND p.cancer_stage IS NOT NULL AND p.cancer_stage <> ''
GROUP BY 1, 2
