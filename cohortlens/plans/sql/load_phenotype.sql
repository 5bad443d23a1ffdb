-- Every row of the phenotype delivery, in table column order.
SELECT patient_id, age, gender, cancer_stage FROM phenotype
