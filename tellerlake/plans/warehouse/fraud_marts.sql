-- The fraud mart for each build and run.
-- uses: mart_inputs
SELECT
    build, run, transaction_sk, transaction_id, account_id, customer_id, amount, transaction_type,
    transaction_status, transaction_date,
    CASE WHEN account_id IS NOT NULL AND transaction_date IS NOT NULL THEN count(*) OVER (
        PARTITION BY build, run, account_id, date_trunc('hour', transaction_date)
    ) END AS transactions_per_hour,
    if(amount >= 10000, 'HIGH_VALUE', if(transactions_per_hour >= 10, 'HIGH_FREQUENCY', 'NORMAL'))
        AS fraud_flag
FROM mart_inputs
