-- uses: bronze_rows
WITH messages AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, max(progress) AS progress
    FROM (
        SELECT kafka_topic, kafka_partition, kafka_offset, 3 AS progress FROM bronze_rows
        UNION ALL SELECT kafka_topic, kafka_partition, kafka_offset, 2 FROM landing_records
        UNION ALL SELECT kafka_topic, kafka_partition, kafka_offset, 1 FROM broker_messages
    )
    WHERE regexp_full_match(kafka_topic, 'banking\.public\.(customers|accounts|transactions)')
    GROUP BY ALL
)
SELECT
    kafka_topic, kafka_partition,
    max(kafka_offset) AS newest_offset,
    max(kafka_offset) FILTER (progress = 3) AS newest_loaded_offset,
    count(*) FILTER (progress = 3) AS loaded_messages,
    count(*) FILTER (progress = 2) AS waiting_in_landing,
    count(*) FILTER (progress = 1) AS waiting_in_broker
FROM messages
GROUP BY ALL
