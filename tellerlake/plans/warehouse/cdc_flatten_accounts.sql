-- uses: account_events
SELECT
    account_id, customer_id, account_type, account_status, currency, balance, created_at,
    updated_at, cdc_operation, snapshot_flag, source_lsn, database_transaction AS transaction_id,
    source_table, source_schema, kafka_topic, kafka_partition, kafka_offset, kafka_key,
    kafka_timestamp, ingestion_timestamp, source_file, row_id, committed_at
FROM account_events
