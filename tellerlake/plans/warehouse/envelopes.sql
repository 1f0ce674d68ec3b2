-- Every bronze row with its parsed payload and the metadata of the change.
-- uses: bronze_rows
SELECT
    *,
    coalesce(json_type(event, '$.after') = 'OBJECT', false) AS has_after,
    event ->> '$.op' AS cdc_operation,
    event ->> '$.source.snapshot' AS snapshot_flag,
    try((event ->> '$.source.lsn')::DECIMAL(38, 0)::BIGINT) AS source_lsn,
    try((event ->> '$.source.txId')::DECIMAL(38, 0)::BIGINT) AS database_transaction,
    event ->> '$.source.table' AS source_table,
    event ->> '$.source.schema' AS source_schema,
    try(epoch_ms((event ->> '$.source.ts_ms')::DECIMAL(38, 0)::BIGINT)) AS committed_at
FROM (
    SELECT
        *,
        CASE WHEN json_valid(payload) THEN payload END AS event,
        CASE WHEN json_valid(kafka_key) THEN kafka_key END AS message_key
    FROM bronze_rows
)
