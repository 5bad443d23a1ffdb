-- Follow-up per diagnosed sample from the contact log, checked against the survival table.
WITH log AS (
    SELECT upper(trim(patient_id, ' ')) AS patient_id, contacted_on, lower(trim(kind, ' ')) AS kind
    FROM contacts
    WHERE patient_id IS NOT NULL AND kind IS NOT NULL AND contacted_on <= DATE '2025-01-06'
),
diagnosed AS (
    SELECT patient_id, MIN(contacted_on) AS diagnosed_on FROM log WHERE kind = 'diagnosis' GROUP BY 1
),
spans AS (
    SELECT patient_id, diagnosed_on,
        COALESCE(MIN(contacted_on) FILTER (kind = 'death'), MAX(contacted_on)) AS ended_on,
        CAST(COUNT(*) FILTER (kind = 'death') > 0 AS INT) AS survival_status
    FROM log JOIN diagnosed USING (patient_id)
    WHERE contacted_on >= diagnosed_on
    GROUP BY 1, 2
),
recorded AS (
    SELECT DISTINCT upper(trim(patient_id, ' ')) AS patient_id, survival_time, survival_status FROM survival
)
SELECT patient_id, diagnosed_on, ended_on, ended_on - diagnosed_on AS follow_up_days, survival_status,
    CASE WHEN survival_status = 1 THEN 'died'
        WHEN DATE '2025-01-06' - ended_on <= 180 THEN 'administrative' ELSE 'lost' END AS ending,
    CASE WHEN EXISTS (FROM recorded r WHERE r.patient_id = s.patient_id AND r.survival_time = ended_on - diagnosed_on
            AND r.survival_status = s.survival_status) THEN 'agrees'
        WHEN EXISTS (FROM recorded r WHERE r.patient_id = s.patient_id) THEN 'differs' ELSE 'absent' END AS survival_check
FROM spans s
