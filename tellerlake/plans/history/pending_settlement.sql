-- uses: transaction_events
WITH
logged AS (
    SELECT *, (source_lsn, kafka_partition, kafka_offset) AS place
    FROM transaction_events
    WHERE transaction_id IS NOT NULL AND source_lsn IS NOT NULL
        AND cdc_operation IS DISTINCT FROM 'd'
),
pending AS (
    SELECT DISTINCT ON (transaction_id) * FROM logged WHERE transaction_status = 'PENDING'
    ORDER BY place
)
SELECT DISTINCT ON (p.transaction_id)
    p.transaction_id, p.account_id, p.amount, p.committed_at AS pending_since,
    s.transaction_status AS outcome, s.committed_at AS settled_at,
    epoch_ms(s.committed_at) - epoch_ms(p.committed_at) AS wait_ms
FROM pending p
LEFT JOIN (FROM logged WHERE transaction_status IN ('COMPLETED', 'FAILED')) s
    ON s.transaction_id = p.transaction_id AND s.source_lsn > p.source_lsn
ORDER BY s.place
