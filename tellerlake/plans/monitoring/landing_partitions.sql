WITH files AS (
    SELECT
        'BRONZE_' || upper(split_part(object_key, '/', 2)) || '_RAW' AS table_name,
        nullif(regexp_extract(object_key, '/(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/', 1), '')
            AS hour_folder,
        size_bytes,
        CASE
            WHEN object_key LIKE 'processed/%' THEN 'archived'
            WHEN object_key IN (SELECT source_path FROM load_audit WHERE status = 'SUCCESS')
                THEN 'left_behind'
            WHEN object_key IN (SELECT source_path FROM load_audit WHERE status = 'FAILED')
                THEN 'failing'
            ELSE 'waiting'
        END AS state
    FROM landing_objects
    WHERE regexp_full_match(
        object_key, '(raw|processed)/(customers|accounts|transactions)/.*\.parquet', 's'
    )
)
SELECT
    table_name, hour_folder, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
    count(*) FILTER (state = 'waiting') AS waiting,
    count(*) FILTER (state = 'failing') AS failing,
    count(*) FILTER (state = 'left_behind') AS left_behind,
    count(*) FILTER (state = 'archived') AS archived
FROM files
GROUP BY ALL
