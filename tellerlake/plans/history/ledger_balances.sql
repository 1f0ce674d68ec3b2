-- uses: account_events, standing_transactions
WITH
balances AS (
    SELECT
        account_id, min(source_lsn) AS opening_lsn,
        first(balance ORDER BY source_lsn, kafka_partition, kafka_offset) AS opening_balance,
        last(balance ORDER BY source_lsn, kafka_partition, kafka_offset) AS reported_balance
    FROM account_events
    WHERE cdc_operation IS DISTINCT FROM 'd'
        AND account_id IS NOT NULL AND source_lsn IS NOT NULL AND balance IS NOT NULL
    GROUP BY account_id
),
posted AS (FROM standing_transactions WHERE transaction_status = 'COMPLETED'),
legs(posted_to, source_lsn, credit, debit) AS (
    SELECT account_id, source_lsn, amount, 0 FROM posted WHERE transaction_type = 'DEPOSIT'
    UNION ALL
    SELECT account_id, source_lsn, 0, amount
    FROM posted WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER')
    UNION ALL
    SELECT related_account_id, source_lsn, amount, 0 FROM posted WHERE transaction_type = 'TRANSFER'
)
SELECT
    account_id, opening_balance,
    coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credits,
    coalesce(sum(debit), 0)::DECIMAL(28, 2) AS debits,
    (opening_balance + credits - debits)::DECIMAL(28, 2) AS ledger_balance,
    reported_balance,
    (reported_balance - ledger_balance)::DECIMAL(28, 2) AS difference
FROM balances LEFT JOIN legs ON posted_to = account_id AND source_lsn > opening_lsn
GROUP BY account_id, opening_balance, reported_balance
