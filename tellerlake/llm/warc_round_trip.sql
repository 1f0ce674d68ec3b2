SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    IF(payload_bytes >= 1000 AND page_id < latest, 'revisit', 'response') AS record_type,
    IF(record_type = 'revisit', latest, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS latest
    FROM pages
)
