-- uses: fact_transactions
SELECT
    account_id, date_trunc('hour', transaction_date) AS transaction_hour,
    count(*) AS transactions_per_hour
FROM fact_transactions
GROUP BY ALL
