-- Distinct people (12-character id prefix) per recorded age above 1.
SELECT age, COUNT(DISTINCT substr(patient_id, 1, 12)) AS patient_count
FROM phenotype
WHERE age IS NOT NULL AND age > 1
GROUP BY age
