-- Each document without the three-line windows that stand earlier in the corpus.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT *, line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS content
    FROM lines
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, (regexp_matches(content, '[^\x20\x09-\x0D]')
               AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1) IS TRUE AS is_later
    FROM windows
), covered AS (
    SELECT *, bool_or(is_later) OVER (own ROWS 2 PRECEDING) AS goes,
           bool_or(is_later) OVER (own ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS previous_goes
    FROM judged
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text,
       count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (goes AND previous_goes IS NOT TRUE) AS n_spans
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
