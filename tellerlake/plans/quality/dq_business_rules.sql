-- uses: dim_customers, dim_accounts, fact_transactions
SELECT
    'duplicate_current' AS check_name, 'dim_customers' AS dataset, 'customer_id' AS column_name,
    customer_id::VARCHAR AS row_id, NULL::VARCHAR AS account_sk,
    count(*)::DECIMAL(18, 2) AS observed
FROM dim_customers WHERE is_current GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'negative_balance', 'dim_accounts', 'balance', account_id, account_sk, balance
FROM dim_accounts WHERE balance < 0
UNION ALL
SELECT 'orphan_account', 'dim_accounts', 'customer_id', account_id, account_sk, NULL
FROM dim_accounts ANTI JOIN dim_customers USING (customer_id)
UNION ALL
SELECT 'nonpositive_amount', 'fact_transactions', 'amount', transaction_id, NULL, amount
FROM fact_transactions WHERE amount <= 0
