-- Build the table of current responses by merging in each month's landings in turn.
SELECT *, min(landed_at) OVER response AS first_landed_at, min(landed_at) OVER response <> landed_at AS was_edited
FROM observations
WINDOW response AS (PARTITION BY response_id)
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY landed_at DESC) = 1
