-- Number the runs of equal names in neighbouring rows of the org sheet.
WITH neighbours AS (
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
)
SELECT *, CASE duplicate_flag WHEN 'Y' THEN full_name || run_position ELSE full_name END AS unique_name FROM runs
