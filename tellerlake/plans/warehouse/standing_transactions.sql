-- Each transaction's latest event that is not a delete.
-- uses: stg_transactions
SELECT *
FROM stg_transactions
WHERE cdc_operation IS DISTINCT FROM 'd'
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY (source_lsn, kafka_partition, kafka_offset, ingestion_timestamp) DESC
)
