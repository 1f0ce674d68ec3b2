SELECT
    transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
    account_id, amount, transaction_date,
    (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike)) / 1e6 AS gap_seconds
FROM src_transactions
WHERE transaction_date IS NOT NULL AND transaction_status <> 'FAILED'
WINDOW alike AS (
    PARTITION BY account_id, transaction_type, amount, related_account_id
    ORDER BY transaction_date, transaction_id
)
QUALIFY gap_seconds <= 60
