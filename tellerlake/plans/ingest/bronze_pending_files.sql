SELECT
    'BRONZE_' || upper(split_part(object_key, '/', 2)) || '_RAW' AS table_name,
    object_key AS source_path,
    split_part(object_key, '/', -1) AS file_name,
    size_bytes,
    (SELECT count(*) FROM load_audit a WHERE a.source_path = object_key AND status = 'FAILED')
        AS failed_attempts
FROM landing_objects
WHERE regexp_full_match(object_key, 'raw/(customers|accounts|transactions)/.*\.parquet', 's')
    AND object_key NOT IN (SELECT source_path FROM load_audit WHERE status = 'SUCCESS')
