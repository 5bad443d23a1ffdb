-- Malformed sample ids and their repairs, found by comparing each with every known id.
WITH malformed AS (
    SELECT table_name, patient_id AS old_id, upper(trim(patient_id, ' ')) AS cleaned, COUNT(*) AS row_count
    FROM (SELECT 'gene_expression' AS table_name, patient_id FROM gene_expression
        UNION ALL SELECT 'contacts', patient_id FROM contacts)
    WHERE NOT regexp_full_match(patient_id, 'P-[A-Z]{2}-[0-9]{7}-[0-9]{2}[A-Z]')
    GROUP BY ALL
),
known AS (
    SELECT patient_id FROM phenotype UNION SELECT patient_id FROM survival
),
near AS (
    SELECT cleaned, COUNT(*) AS ids, MIN(patient_id) AS nearest
    FROM (SELECT DISTINCT cleaned FROM malformed)
    JOIN (FROM known WHERE regexp_full_match(patient_id, 'P-[A-Z]{2}-[0-9]{7}-[0-9]{2}[A-Z]'))
        ON levenshtein(cleaned, patient_id) = 1
    GROUP BY 1
),
decided AS (
    SELECT *, CASE WHEN regexp_full_match(cleaned, 'P-[A-Z]{2}-[0-9]{7}-[0-9]{2}[A-Z]') THEN 'case_or_space'
        WHEN ids = 1 THEN 'one_character' WHEN ids > 1 THEN 'ambiguous' ELSE 'unknown' END AS reason
    FROM malformed LEFT JOIN near USING (cleaned)
)
SELECT table_name, old_id,
    CASE reason WHEN 'case_or_space' THEN cleaned WHEN 'one_character' THEN nearest END AS new_id, reason, row_count
FROM decided
