-- The ids of deleted customers, of their accounts and of those accounts' transactions, as text.
-- uses: customer_events, stg_accounts, stg_transactions
WITH
customers AS (SELECT row_id FROM customer_events WHERE cdc_operation = 'd' AND row_id IS NOT NULL),
accounts AS (SELECT account_id FROM stg_accounts WHERE customer_id IN (FROM customers))
SELECT 'customer' AS kind, row_id::VARCHAR AS id FROM customers
UNION SELECT 'account', account_id::VARCHAR FROM accounts
UNION SELECT 'transaction', transaction_id FROM stg_transactions WHERE account_id IN (FROM accounts)
