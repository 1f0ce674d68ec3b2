-- uses: customer_events
SELECT
    customer_id, first_name, last_name, email, phone, created_at, updated_at, cdc_operation,
    snapshot_flag, source_lsn, database_transaction AS transaction_id, source_table, source_schema,
    kafka_topic, kafka_partition, kafka_offset, kafka_key, kafka_timestamp, ingestion_timestamp,
    source_file, row_id, committed_at
FROM customer_events
