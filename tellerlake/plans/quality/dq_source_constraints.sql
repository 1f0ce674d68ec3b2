-- uses: stg_customers, stg_accounts, fact_transactions
WITH judged(dataset, row_id, verdicts) AS (
    SELECT 'stg_customers', customer_id::VARCHAR, MAP {
        'first_name required': first_name IS NULL,
        'last_name required': last_name IS NULL,
        'email required': email IS NULL,
        'first_name too_long': length(first_name) > 50,
        'last_name too_long': length(last_name) > 50,
        'email too_long': length(email) > 100,
        'phone too_long': length(phone) > 20,
        'email duplicate': count(email) OVER (PARTITION BY email) > 1
    }
    FROM stg_customers
    UNION ALL
    SELECT 'stg_accounts', account_id, MAP {
        'customer_id required': customer_id IS NULL,
        'account_type required': account_type IS NULL,
        'balance required': balance IS NULL,
        'currency required': currency IS NULL,
        'account_type too_long': length(account_type) > 20,
        'account_status too_long': length(account_status) > 20,
        'currency too_long': length(currency) > 3,
        'balance sign': balance < 0,
        'customer_id reference': customer_id NOT IN (SELECT customer_id FROM stg_customers)
    }
    FROM stg_accounts
    UNION ALL
    SELECT 'fact_transactions', transaction_id, MAP {
        'account_id required': account_id IS NULL,
        'transaction_type required': transaction_type IS NULL,
        'amount required': amount IS NULL,
        'transaction_status required': transaction_status IS NULL,
        'transaction_type too_long': length(transaction_type) > 20,
        'transaction_status too_long': length(transaction_status) > 20,
        'amount sign': amount <= 0,
        'account_id reference': account_id NOT IN (SELECT account_id FROM stg_accounts),
        'related_account_id reference':
            related_account_id NOT IN (SELECT account_id FROM stg_accounts)
    }
    FROM fact_transactions
)
SELECT
    dataset, row_id,
    split_part(verdict.key, ' ', 1) AS column_name, split_part(verdict.key, ' ', 2) AS broken_rule
FROM (SELECT dataset, row_id, unnest(map_entries(verdicts)) AS verdict FROM judged)
WHERE verdict.value
