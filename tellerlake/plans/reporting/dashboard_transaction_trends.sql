-- uses: fact_transactions
WITH days AS (
    SELECT
        currency, transaction_type, transaction_date::DATE AS activity_date,
        count(*) AS transactions, count(*) FILTER (transaction_status = 'FAILED') AS failed,
        coalesce(sum(amount) FILTER (transaction_status = 'COMPLETED'), 0)::DECIMAL(28, 2)
            AS completed_amount
    FROM fact_transactions
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    sum(e.completed_amount) FILTER (e.activity_date > d.activity_date - 7)::DECIMAL(28, 2)
        AS amount_7_days,
    sum(e.completed_amount) FILTER (e.activity_date >= date_trunc('month', d.activity_date))
        ::DECIMAL(28, 2) AS amount_month_to_date,
    coalesce(sum(e.completed_amount) FILTER (e.activity_date = d.activity_date - 7), 0)
        ::DECIMAL(28, 2) AS amount_week_before
FROM days d JOIN days e
    ON e.currency IS NOT DISTINCT FROM d.currency
    AND e.transaction_type IS NOT DISTINCT FROM d.transaction_type
    AND e.activity_date <= d.activity_date
GROUP BY ALL
