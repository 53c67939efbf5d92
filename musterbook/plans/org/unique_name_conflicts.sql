-- Find the rows where the two ways of numbering disagree, or where a numbered name still collides.
WITH named AS (
    SELECT *, CASE WHEN count(*) OVER namesakes = 1 THEN full_name
                   ELSE full_name || row_number() OVER (namesakes ORDER BY user_id NULLS LAST, row_ord)
              END AS unique_name
    FROM org_flat
    WINDOW namesakes AS (PARTITION BY lower(full_name))
), neighbours AS (
    SELECT row_ord, full_name,
           lag(row_ord) OVER sheet = row_ord - 1 AND lower(lag(full_name) OVER sheet) = lower(full_name) AS as_above,
           lead(row_ord) OVER sheet = row_ord + 1 AND lower(lead(full_name) OVER sheet) = lower(full_name) AS as_below
    FROM org_flat
    WINDOW sheet AS (ORDER BY row_ord)
), runs AS (
    SELECT row_ord, full_name,
           row_ord + 1 - max(row_ord) FILTER (as_above IS NOT TRUE) OVER (ORDER BY row_ord) AS run_position,
           CASE WHEN as_above OR as_below THEN 'Y' ELSE 'N' END AS duplicate_flag
    FROM neighbours
), both_ways AS (
    SELECT row_ord, r.full_name, unique_name AS script_name,
           CASE duplicate_flag WHEN 'Y' THEN r.full_name || run_position ELSE r.full_name END AS sheet_name
    FROM runs r JOIN named USING (row_ord)
    WHERE r.full_name IS NOT NULL
)
SELECT *, script_name <> sheet_name AS disagree,
       count(*) OVER (PARTITION BY lower(script_name)) - 1 AS script_clashes,
       count(*) OVER (PARTITION BY lower(sheet_name)) - 1 AS sheet_clashes
FROM both_ways
QUALIFY disagree OR script_clashes > 0 OR sheet_clashes > 0
