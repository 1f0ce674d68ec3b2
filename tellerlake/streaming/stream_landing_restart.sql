-- uses: stream_landing
SELECT
    kafka_topic, kafka_partition, count(*) AS landed_rows,
    count(DISTINCT kafka_offset) AS distinct_offsets, count(*) - count(payload) AS null_payloads,
    min(kafka_offset) AS first_offset, max(kafka_offset) + 1 AS next_offset
FROM stream_landing
GROUP BY ALL
