-- uses: envelopes
SELECT
    table_name, ingestion_timestamp::DATE AS ingestion_date, cdc_operation, snapshot_flag,
    count(*) AS bronze_rows,
    count(DISTINCT (kafka_partition, kafka_offset)) AS messages,
    count(DISTINCT kafka_key) AS changed_keys,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM envelopes
GROUP BY ALL
