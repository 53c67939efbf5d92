-- Title-case the org sheet's names, and flag and number namesakes wherever they stand.
WITH numbered AS (
    SELECT row_ord, user_id, full_name,
           array_to_string([
               upper(run[1]) || lower(run[2:])
               FOR run IN regexp_extract_all(full_name, '[\p{Ll}\p{Lu}\p{Lt}]+|[^\p{Ll}\p{Lu}\p{Lt}]+|^$')
           ], '') AS titled_name,
           count(full_name) OVER namesakes > 1 AS is_duplicate,
           greatest(count(full_name) OVER (namesakes ORDER BY user_id NULLS LAST, row_ord) - 1, 0) AS duplicate_ordinal
    FROM org_flat
    WINDOW namesakes AS (PARTITION BY lower(full_name))
)
SELECT *, CASE WHEN is_duplicate THEN full_name || (duplicate_ordinal + 1) ELSE full_name END AS unique_name
FROM numbered
