-- Each account's latest event as each run sees it.
-- uses: refresh_runs, account_events
SELECT
    run, account_id, customer_id, account_type, account_status, currency, balance, created_at,
    updated_at, cdc_operation, snapshot_flag, source_lsn, database_transaction AS transaction_id,
    source_table, source_schema, kafka_topic, kafka_partition, kafka_offset, kafka_key,
    kafka_timestamp, ingestion_timestamp, source_file
FROM account_events JOIN refresh_runs ON loaded_at < loaded_before
WHERE account_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY run, account_id
    ORDER BY (updated_at, source_lsn, kafka_partition, kafka_offset, ingestion_timestamp) DESC
)
