-- uses: customer_events, account_events, transaction_events
SELECT
    table_name,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN event IS NULL THEN 'malformed'
        WHEN cdc_operation = 'd' AND NOT has_after THEN 'delete'
        WHEN NOT has_after THEN 'no_after'
        ELSE 'bad_key'
    END AS reason,
    kafka_partition, kafka_offset, kafka_key, source_file, payload
FROM (
    FROM customer_events WHERE customer_id IS NULL
    UNION ALL BY NAME FROM account_events WHERE account_id IS NULL
    UNION ALL BY NAME FROM transaction_events WHERE transaction_id IS NULL
)
