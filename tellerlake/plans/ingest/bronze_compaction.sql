-- uses: bronze_rows
SELECT
    table_name, kafka_partition, kafka_offset, kafka_topic, kafka_key, kafka_timestamp,
    ingestion_timestamp, payload, source_file, loaded_at,
    ingestion_timestamp::DATE AS ingestion_date, count(*) OVER message AS copies
FROM bronze_rows
WINDOW message AS (PARTITION BY table_name, kafka_partition, kafka_offset)
QUALIFY 1 = row_number() OVER (message ORDER BY loaded_at, ingestion_timestamp, source_file)
