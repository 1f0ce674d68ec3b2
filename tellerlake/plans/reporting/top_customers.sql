WITH volumes AS (
    SELECT
        date_trunc('month', transaction_date)::DATE AS activity_month, currency, customer_id,
        count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM src_transactions JOIN src_accounts USING (account_id)
    WHERE transaction_status = 'COMPLETED' AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    activity_month, currency,
    row_number() OVER (PARTITION BY activity_month, currency ORDER BY -total_amount, customer_id)
        ::INTEGER AS place,
    customer_id, first_name, last_name, transactions, total_amount
FROM volumes LEFT JOIN src_customers USING (customer_id)
QUALIFY place <= 10
