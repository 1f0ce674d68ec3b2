-- DuckDB decodes an invalid byte as a question mark, which is then turned into U+FFFD.
SELECT
    split_part(kafka_topic, '.', -1) AS table_name,
    'raw/' || table_name || '/year=2025/month=05/day=01/hour=00' AS folder,
    '2025-05-01T00:00:00+00:00' AS ingestion_timestamp,
    kafka_topic, kafka_partition::BIGINT AS kafka_partition, kafka_offset,
    nullif(
        coalesce(try(decode(kafka_key)), replace(decode(kafka_key, 'replace'), '?', chr(65533))), ''
    ) AS kafka_key,
    replace(
        strftime(nullif(kafka_timestamp, TIMESTAMP 'epoch'), '%Y-%m-%dT%H:%M:%S.%f+00:00'),
        '.000000',
        ''
    ) AS kafka_timestamp,
    nullif(
        coalesce(
            try(decode(kafka_value)), replace(decode(kafka_value, 'replace'), '?', chr(65533))
        ),
        ''
    ) AS payload
FROM broker_messages
WHERE kafka_topic IN (
    'banking.public.customers', 'banking.public.accounts', 'banking.public.transactions'
)
