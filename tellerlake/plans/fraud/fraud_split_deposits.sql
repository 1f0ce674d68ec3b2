WITH
marked AS (
    SELECT
        customer_id, account_id, amount, transaction_date,
        lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date)
            >= transaction_date - INTERVAL 24 HOUR AS continues
    FROM src_transactions JOIN src_accounts USING (account_id)
    WHERE transaction_type = 'DEPOSIT' AND transaction_status = 'COMPLETED'
        AND transaction_date IS NOT NULL AND amount >= 9000 AND amount < 10000
),
numbered AS (
    SELECT
        *,
        count_if(continues IS NOT TRUE) OVER (PARTITION BY customer_id ORDER BY transaction_date)
            AS series
    FROM marked
)
SELECT
    customer_id, min(transaction_date) AS first_deposit, max(transaction_date) AS last_deposit,
    count(*) AS deposits, count(DISTINCT account_id) AS accounts,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM numbered
GROUP BY customer_id, series
HAVING count(*) >= 3
