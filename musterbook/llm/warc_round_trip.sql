-- What an archive of all pages, with each payload stored once, gives back for each page.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS stored
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string(list_transform(range(32), lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (('0x' || substr(hex, 1 + digit // 4 * 5, 5))::INT >> (15 - digit % 4 * 5)) % 32]), '') AS payload_digest,
       if(page_id = stored, 'response', 'revisit') AS record_type, nullif(stored, page_id) AS refers_to, 'ok' AS status
FROM payloads
