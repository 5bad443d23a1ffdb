-- People, weighted exact median age and share aged 50 to 79, from the age distribution.
WITH dist AS (
SELECT age, COUNT(DISTINCT substr(patient_id, 1, 12)) AS patient_count
FROM phenotype
WHERE age IS NOT NULL AND age > 1 AND patient_id IS NOT NULL
GROUP BY age
),
expanded AS (SELECT age FROM dist, unnest(range(patient_count)) AS t(i))
SELECT
    CAST(COALESCE((SELECT SUM(patient_count) FROM dist), 0) AS BIGINT) AS people,
    (SELECT CAST(quantile_cont(CAST(age AS DOUBLE), 0.5) AS DOUBLE) FROM expanded) AS median_age,
    (SELECT CAST(SUM(CASE WHEN age BETWEEN 50 AND 79 THEN patient_count ELSE 0 END) AS DOUBLE) / NULLIF(SUM(patient_count), 0) FROM dist) AS share_50_79
