SELECT
    account_id, date_trunc('hour', transaction_date) AS transaction_hour,
    count(*) AS transactions_per_hour, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM src_transactions
GROUP BY ALL
