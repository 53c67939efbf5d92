-- Take each request's file location from its JSON envelope, and check that the file has landed.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(envelope) THEN envelope END::JSON AS body FROM export_requests
), located AS (
    SELECT *, CASE WHEN json_type(body, '$.url') = 'VARCHAR' THEN body ->> '$.url' END AS url FROM parsed
)
SELECT request_id, unit_id, week_start, feed, url AS file_path,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN url IS NULL THEN 'no_url'
            WHEN csv_text IS NULL THEN 'no_file'
            ELSE 'found' END AS status,
       strlen(csv_text) AS size_bytes
FROM located LEFT JOIN landed_files f ON f.file_path = url
