-- uses: transaction_events
WITH
standing AS (
    SELECT *, coalesce(transaction_id, CASE WHEN cdc_operation = 'd' THEN before_id END) AS id
    FROM transaction_events
    WHERE id IS NOT NULL AND source_lsn IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY (source_lsn, kafka_partition, kafka_offset) DESC
    )
),
posted AS (
    FROM standing
    WHERE cdc_operation IS DISTINCT FROM 'd' AND transaction_status = 'COMPLETED'
        AND amount IS NOT NULL
),
legs(account_id, credit, debit) AS (
    SELECT account_id, amount, 0 FROM posted WHERE transaction_type = 'DEPOSIT'
    UNION ALL
    SELECT account_id, 0, amount FROM posted WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER')
    UNION ALL
    SELECT related_account_id, amount, 0 FROM posted WHERE transaction_type = 'TRANSFER'
)
SELECT
    account_id, count(*) AS postings, sum(credit)::DECIMAL(28, 2) AS credits,
    sum(debit)::DECIMAL(28, 2) AS debits, sum(credit - debit)::DECIMAL(28, 2) AS net_flow
FROM legs
WHERE account_id IS NOT NULL
GROUP BY account_id
