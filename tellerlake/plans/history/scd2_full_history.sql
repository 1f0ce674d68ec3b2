-- uses: account_changes
WITH logged AS (
    SELECT DISTINCT ON (account_id, source_lsn) *
    FROM account_changes
    WHERE source_lsn IS NOT NULL AND committed_at IS NOT NULL
    ORDER BY kafka_partition, kafka_offset
)
SELECT
    account_id, customer_id, account_type, account_status, currency, balance, created_at,
    updated_at, source_lsn,
    count(*) FILTER (NOT deleted) OVER log AS version_number,
    committed_at AS valid_from,
    lead(committed_at) OVER log AS valid_to,
    lead(deleted, 1, false) OVER log AS ended_by_delete
FROM logged
WINDOW log AS (PARTITION BY account_id ORDER BY source_lsn)
QUALIFY NOT deleted
