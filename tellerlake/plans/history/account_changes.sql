-- The account events that carry a row or delete one, keyed by whatever identifies the row.
-- uses: account_events
SELECT
    row_id AS account_id, customer_id, account_type, account_status, currency, balance, created_at,
    updated_at, source_lsn, kafka_partition, kafka_offset, committed_at, loaded_at,
    cdc_operation IS NOT DISTINCT FROM 'd' AS deleted,
    (source_lsn NOTNULL, source_lsn, kafka_partition, kafka_offset, ingestion_timestamp)
        AS precedence
FROM account_events
WHERE row_id IS NOT NULL AND (deleted OR has_after)
