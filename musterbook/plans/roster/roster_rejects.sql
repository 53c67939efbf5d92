-- Quarantine the roster rows that lack an id or a valid number, and count each distinct fault.
WITH cells AS (
    SELECT unit_id, week_start, employee_id,
           unnest(['actual_weeks_compliant', 'expected_weeks_compliant', 'leader_compliance']) AS column_name,
           unnest([actual_weeks_compliant, expected_weeks_compliant, leader_compliance]) AS raw_value
    FROM leader_roster
    WHERE employee_id IS NOT NULL
    UNION ALL
    SELECT unit_id, week_start, employee_id, 'employee_id', NULL FROM leader_roster WHERE employee_id IS NULL
)
SELECT *, CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'not_a_number' END AS reason, count(*) AS row_count
FROM cells
WHERE raw_value IS NULL OR NOT (
    regexp_full_match(raw_value, ' *[+-]?[0-9]{1,18}(\.[0-9]+)? *')
    OR (column_name = 'leader_compliance' AND raw_value IN ('Indeterminate', '0%', '100%'))
)
GROUP BY ALL
