-- uses: transaction_events
SELECT
    transaction_id, account_id, transaction_type, amount, related_account_id, transaction_status,
    transaction_date, cdc_operation, snapshot_flag, source_lsn,
    database_transaction AS source_transaction_id, source_table, source_schema, kafka_topic,
    kafka_partition, kafka_offset, kafka_key, kafka_timestamp, ingestion_timestamp, source_file
FROM transaction_events
WHERE transaction_id IS NOT NULL
