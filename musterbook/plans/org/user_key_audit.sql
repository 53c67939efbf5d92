-- Profile the account ids of all four sheets: nulls, repeats, padding and ids the org sheet lacks.
WITH sheets (table_name) AS (
    VALUES ('org_link'), ('leader_targets'), ('org_flat'), ('org_names')
), ids AS (
    SELECT 'org_link' AS table_name, user_id FROM org_link
    UNION ALL SELECT 'leader_targets', user_id FROM leader_targets
    UNION ALL SELECT 'org_flat', user_id FROM org_flat
    UNION ALL SELECT 'org_names', user_id FROM org_names
), usage AS (
    SELECT table_name, upper(user_id) AS user_key, count(*) AS uses FROM ids GROUP BY ALL
), checked AS (
    SELECT *, EXISTS (SELECT 1 FROM org_flat WHERE upper(user_id) = user_key) AS known,
           EXISTS (SELECT 1 FROM org_flat WHERE upper(user_id) = trim(user_key, ' ')) AS known_if_trimmed
    FROM usage
)
SELECT table_name, coalesce(sum(uses), 0)::BIGINT AS row_count,
       coalesce(sum(uses) FILTER (user_key IS NULL), 0)::BIGINT AS null_keys,
       count(user_key) AS distinct_keys, count(user_key) FILTER (uses > 1) AS repeated_keys,
       coalesce(max(uses) FILTER (user_key IS NOT NULL), 0) AS max_rows,
       count(user_key) FILTER (NOT known) AS unknown_keys,
       count(user_key) FILTER (NOT known AND known_if_trimmed) AS fixed_by_trim
FROM sheets LEFT JOIN checked USING (table_name)
GROUP BY table_name
