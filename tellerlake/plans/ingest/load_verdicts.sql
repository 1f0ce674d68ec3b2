-- The audit rows of one load, without their wording and timings.
-- uses: bronze_pending_files, bronze_load
SELECT
    f.table_name, file_name, source_path, count(source_file) AS rows_loaded,
    if(count(source_file) > 0, 'SUCCESS', 'FAILED') AS status
FROM bronze_pending_files f LEFT JOIN bronze_load ON source_file = source_path
GROUP BY ALL
