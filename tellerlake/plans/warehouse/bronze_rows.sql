-- The three bronze tables as one.
SELECT 'customers' AS table_name, * FROM bronze_customers
UNION ALL SELECT 'accounts', * FROM bronze_accounts
UNION ALL SELECT 'transactions', * FROM bronze_transactions
