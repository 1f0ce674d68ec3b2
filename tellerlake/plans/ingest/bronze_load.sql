-- json_valid lets repeated member names pass, which the job does not.
-- uses: bronze_pending_files
WITH parsed AS (
    SELECT
        *,
        try(regexp_replace(ingestion_timestamp, '[+-]\d\d:\d\d$', '')::TIMESTAMP) AS read_at,
        try(regexp_replace(kafka_timestamp, '[+-]\d\d:\d\d$', '')::TIMESTAMP) AS sent_at
    FROM landing_records JOIN bronze_pending_files ON object_key = source_path
)
SELECT
    table_name, read_at AS ingestion_timestamp, kafka_topic, kafka_partition, kafka_offset,
    kafka_key, sent_at AS kafka_timestamp,
    CASE WHEN json_valid(payload) THEN payload END AS payload,
    object_key AS source_file, TIMESTAMP '2025-05-01' AS loaded_at
FROM parsed
WHERE object_key NOT IN (
    SELECT object_key
    FROM parsed
    GROUP BY object_key
    HAVING count(read_at) < count(ingestion_timestamp) OR count(sent_at) < count(kafka_timestamp)
)
