-- Kaplan-Meier survival curve per simplified stage over distinct staged records, status 0 censored.
WITH rows AS (
    SELECT DISTINCT p.patient_id,
        CASE WHEN p.cancer_stage IN ('Stage I', 'Stage IA', 'Stage IB') THEN 'Stage I'
             WHEN p.cancer_stage IN ('Stage II', 'Stage IIA', 'Stage IIB') THEN 'Stage II'
             WHEN p.cancer_stage IN ('Stage IIIA', 'Stage IIIB') THEN 'Stage III'
             ELSE p.cancer_stage END AS simplified_stage,
        s.survival_time, s.survival_status
    FROM phenotype p
    JOIN survival s ON p.patient_id = s.patient_id
    WHERE p.cancer_stage IS NOT NULL AND p.cancer_stage <> ''
      AND s.survival_time IS NOT NULL AND s.survival_time >= 0 AND s.survival_status IN (0, 1)
),
counts AS (
    SELECT simplified_stage, survival_time AS t, COUNT(*) AS n, COUNT(*) FILTER (WHERE survival_status = 1) AS d
    FROM rows GROUP BY 1, 2
),
risk AS (
    SELECT *, SUM(n) OVER (PARTITION BY simplified_stage ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk
    FROM counts
),
km AS (
    SELECT simplified_stage, t, at_risk, d,
        PRODUCT(1 - d / at_risk) OVER (PARTITION BY simplified_stage ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p
    FROM risk WHERE d > 0
)
SELECT simplified_stage, CAST(t AS DOUBLE) AS time, CAST(at_risk AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS deaths, p AS survival_probability
FROM km
