-- uses: bronze_pending_files
WITH judged AS (
    SELECT
        object_key,
        CASE
            WHEN try(regexp_replace(ingestion_timestamp, '[+-]\d\d:\d\d$', '')::TIMESTAMP) IS NULL
                THEN 'invalid ingestion_timestamp "' || ingestion_timestamp || '"'
            WHEN try(regexp_replace(kafka_timestamp, '[+-]\d\d:\d\d$', '')::TIMESTAMP) IS NULL
                THEN 'invalid kafka_timestamp "' || kafka_timestamp || '"'
        END AS problem
    FROM landing_records
)
SELECT
    table_name, source_path,
    coalesce(min(problem), 'the file has no readable rows') AS error_message,
    count(problem) AS bad_rows, count(object_key) AS held_back_rows
FROM bronze_pending_files LEFT JOIN judged ON object_key = source_path
GROUP BY table_name, source_path
HAVING bad_rows > 0 OR held_back_rows = 0
