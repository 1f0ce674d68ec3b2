-- The broker's messages as bronze rows, without the names of their files.
-- uses: stream_landing
SELECT
    'BRONZE_' || upper(table_name) || '_RAW' AS table_name,
    TIMESTAMP '2025-05-01' AS ingestion_timestamp,
    kafka_topic, kafka_partition, kafka_offset, kafka_key,
    kafka_timestamp::TIMESTAMP AS kafka_timestamp,
    CASE WHEN json_valid(payload) THEN payload END AS payload
FROM stream_landing
