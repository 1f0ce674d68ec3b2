-- uses: bronze_load
WITH moved AS (
    SELECT 'processed/' || o.object_key[5:] AS object_key, size_bytes, o.object_key AS moved_from
    FROM landing_objects o
    WHERE o.object_key IN (SELECT source_file FROM bronze_load)
)
FROM moved
UNION ALL
SELECT object_key, size_bytes, NULL
FROM landing_objects
WHERE object_key NOT IN (SELECT unnest([object_key, moved_from]) FROM moved)
