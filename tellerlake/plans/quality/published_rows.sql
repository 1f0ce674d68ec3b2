-- The rows of the nine checked datasets as one table, each with its own id as text.
-- uses: stg_customers, stg_accounts, stg_transactions, dim_customers, dim_accounts
-- uses: fact_transactions, customer_summary, account_summary, fraud_monitoring
SELECT 'stg_customers' AS dataset, customer_id::VARCHAR AS row_id, * EXCLUDE (transaction_id)
FROM stg_customers
UNION ALL BY NAME
SELECT 'stg_accounts' AS dataset, account_id AS row_id, * EXCLUDE (transaction_id) FROM stg_accounts
UNION ALL BY NAME
SELECT 'stg_transactions' AS dataset, transaction_id AS row_id, * FROM stg_transactions
UNION ALL BY NAME
SELECT 'dim_customers' AS dataset, customer_id AS row_id, * FROM dim_customers
UNION ALL BY NAME
SELECT 'dim_accounts' AS dataset, account_id AS row_id, * FROM dim_accounts
UNION ALL BY NAME
SELECT 'fact_transactions' AS dataset, transaction_id AS row_id, * FROM fact_transactions
UNION ALL BY NAME
SELECT 'customer_summary' AS dataset, customer_id AS row_id, * FROM customer_summary
UNION ALL BY NAME
SELECT 'account_summary' AS dataset, account_id AS row_id, * FROM account_summary
UNION ALL BY NAME
SELECT 'fraud_monitoring' AS dataset, transaction_id AS row_id, * FROM fraud_monitoring
