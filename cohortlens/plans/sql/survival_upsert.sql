-- Survival with follow-up revisions merged in: latest recorded revision per sample.
WITH cand AS (
    SELECT patient_id, survival_time, survival_status, 0 AS from_update, NULL::TIMESTAMPTZ AS recorded_at FROM survival WHERE patient_id IS NOT NULL
    UNION ALL
    SELECT patient_id, survival_time, survival_status, 1, recorded_at FROM survival_updates
    WHERE patient_id IS NOT NULL AND recorded_at IS NOT NULL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY from_update DESC, recorded_at DESC NULLS LAST,
        CASE WHEN survival_status = 1 THEN 4 WHEN survival_status = 0 THEN 3 WHEN survival_status IS NOT NULL THEN 2 ELSE 1 END DESC,
        survival_time DESC NULLS LAST) AS rn
    FROM cand
)
SELECT patient_id, survival_time, survival_status FROM ranked WHERE rn = 1
