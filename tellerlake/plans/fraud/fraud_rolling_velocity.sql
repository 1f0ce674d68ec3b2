SELECT
    transaction_id, account_id, transaction_date,
    count(*) OVER last_hour AS trailing_count,
    (sum(amount) OVER last_hour)::DECIMAL(28, 2) AS trailing_amount,
    count(*) OVER (PARTITION BY account_id, date_trunc('hour', transaction_date))
        AS calendar_hour_count,
    calendar_hour_count < 10 AS missed_by_hourly_rule
FROM src_transactions
WHERE transaction_date IS NOT NULL
WINDOW last_hour AS (
    PARTITION BY account_id ORDER BY epoch_us(transaction_date)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
)
QUALIFY trailing_count >= 10
