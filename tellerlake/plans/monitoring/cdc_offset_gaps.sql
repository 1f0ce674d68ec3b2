-- uses: bronze_rows
SELECT
    kafka_topic, kafka_partition,
    1 + lag(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
        AS first_missing,
    kafka_offset - 1 AS last_missing,
    kafka_offset - first_missing AS missing_messages
FROM (
    SELECT kafka_topic, kafka_partition, kafka_offset FROM bronze_rows
    UNION SELECT kafka_topic, kafka_partition, kafka_offset FROM landing_records
    UNION SELECT kafka_topic, kafka_partition, kafka_offset FROM broker_messages
)
QUALIFY missing_messages > 0
