WITH members AS (
    SELECT
        customer_id, date_trunc('month', created_at)::DATE AS joined_month,
        count(*) OVER (PARTITION BY joined_month) AS cohort_size
    FROM src_customers
    WHERE created_at IS NOT NULL
)
SELECT
    joined_month, date_trunc('month', transaction_date)::DATE AS activity_month,
    date_diff('month', joined_month, transaction_date)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM members JOIN src_accounts USING (customer_id) JOIN src_transactions USING (account_id)
WHERE transaction_status = 'COMPLETED' AND transaction_date IS NOT NULL
GROUP BY joined_month, activity_month, months_since, cohort_size
