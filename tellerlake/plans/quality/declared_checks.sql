-- The 56 checks. argument holds the accepted values, or the parent dataset.
SELECT check_name, dataset, unnest(string_split(column_names, ' ')) AS column_name, argument
FROM (VALUES
    ('not_null', 'stg_customers', 'customer_id first_name last_name email', NULL),
    ('not_null', 'stg_accounts', 'account_id customer_id', NULL),
    ('not_null', 'stg_transactions', 'transaction_id account_id', NULL),
    ('not_null', 'dim_customers', 'customer_sk customer_id email', NULL),
    ('not_null', 'dim_accounts', 'account_sk account_id is_current', NULL),
    ('not_null', 'fact_transactions',
        'transaction_sk transaction_id account_sk customer_id amount', NULL),
    ('not_null', 'customer_summary',
        'customer_id total_accounts current_total_balance total_transactions', NULL),
    ('not_null', 'account_summary', 'account_id customer_id balance', NULL),
    ('not_null', 'fraud_monitoring', 'transaction_id', NULL),
    ('unique', 'stg_customers', 'customer_id', NULL),
    ('unique', 'stg_accounts', 'account_id', NULL),
    ('unique', 'stg_transactions', 'transaction_id', NULL),
    ('unique', 'dim_customers', 'customer_sk', NULL),
    ('unique', 'dim_accounts', 'account_sk', NULL),
    ('unique', 'fact_transactions', 'transaction_sk transaction_id', NULL),
    ('unique', 'customer_summary', 'customer_id', NULL),
    ('unique', 'account_summary', 'account_id', NULL),
    ('unique', 'fraud_monitoring', 'transaction_id', NULL),
    ('accepted_values', 'stg_accounts', 'account_type', 'Checking Savings'),
    ('accepted_values', 'dim_accounts', 'account_type', 'Checking Savings'),
    ('accepted_values', 'stg_accounts', 'account_status', 'Active Closed'),
    ('accepted_values', 'dim_accounts', 'account_status', 'Active Closed Frozen'),
    ('accepted_values', 'stg_transactions', 'transaction_type', 'DEPOSIT WITHDRAWAL TRANSFER'),
    ('accepted_values', 'fact_transactions', 'transaction_type', 'DEPOSIT WITHDRAWAL TRANSFER'),
    ('accepted_values', 'stg_transactions', 'transaction_status', 'COMPLETED FAILED PENDING'),
    ('accepted_values', 'fact_transactions', 'transaction_status', 'COMPLETED FAILED PENDING'),
    ('accepted_values', 'dim_customers', 'is_current', 'true false'),
    ('accepted_values', 'fraud_monitoring', 'fraud_flag', 'NORMAL SUSPICIOUS HIGH_RISK'),
    ('relationships', 'stg_accounts', 'customer_id', 'stg_customers'),
    ('relationships', 'stg_transactions', 'account_id', 'stg_accounts'),
    ('relationships', 'dim_accounts', 'customer_id', 'dim_customers'),
    ('relationships', 'fact_transactions', 'account_sk', 'dim_accounts'),
    ('relationships', 'fact_transactions', 'customer_id', 'dim_customers'),
    ('duplicate_current', 'dim_customers', 'customer_id', NULL),
    ('negative_balance', 'dim_accounts', 'balance', NULL),
    ('orphan_account', 'dim_accounts', 'customer_id', NULL),
    ('nonpositive_amount', 'fact_transactions', 'amount', NULL)
) AS declared(check_name, dataset, column_names, argument)
