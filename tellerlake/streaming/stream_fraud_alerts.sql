-- uses: standing_transactions
SELECT
    transaction_id, account_id, amount, transaction_date,
    CASE WHEN account_id IS NOT NULL AND transaction_date IS NOT NULL THEN
        count(*) OVER (PARTITION BY account_id, date_trunc('hour', transaction_date))
    END AS transactions_per_hour,
    if(amount >= 10000, 'HIGH_VALUE', 'HIGH_FREQUENCY') AS fraud_flag
FROM standing_transactions
QUALIFY amount >= 10000 OR transactions_per_hour >= 10
