WITH
marked AS (
    SELECT
        *,
        lag(transaction_date) OVER (PARTITION BY account_id ORDER BY transaction_date)
            >= transaction_date - INTERVAL 30 MINUTE AS continues
    FROM src_transactions
    WHERE transaction_date IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count_if(continues IS NOT TRUE) OVER (PARTITION BY account_id ORDER BY transaction_date)
            AS session
    FROM marked
)
SELECT
    account_id, min(transaction_date) AS first_transaction,
    max(transaction_date) AS last_transaction, count(*) AS transactions,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM numbered
GROUP BY account_id, session
