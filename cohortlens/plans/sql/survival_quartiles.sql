-- Ascending survival-time quartile per distinct survival record, NULLs last.
SELECT patient_id, survival_time, survival_status,
    CAST(NTILE(4) OVER (ORDER BY survival_time ASC NULLS LAST, patient_id ASC NULLS LAST, survival_status ASC NULLS LAST) AS INTEGER) AS survival_risk_quartile
FROM (SELECT DISTINCT patient_id, survival_time, survival_status FROM survival WHERE patient_id IS NOT NULL)
