-- uses: account_marts, customer_marts, fraud_marts
WITH contents(datasets, run, id, money) AS (
    SELECT ['stg_customers'], run, customer_id::VARCHAR, 0::DECIMAL(28, 2) FROM customer_states
    UNION ALL
    SELECT ['stg_accounts'], run, account_id, balance FROM account_states
    UNION ALL
    SELECT ['stg_transactions'], run, transaction_id, amount
    FROM transaction_events JOIN refresh_runs ON loaded_at < loaded_before
    WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT ['customers_snapshot', 'dim_customers'], run, customer_id, 0
    FROM customer_versions JOIN refresh_runs ON first_run <= run
    UNION ALL
    SELECT ['accounts_snapshot', 'dim_accounts'], run, account_id, balance
    FROM account_versions JOIN refresh_runs ON first_run <= run
    UNION ALL
    SELECT ['fact_transactions'], run, transaction_id, amount FROM merged_facts
    UNION ALL
    SELECT ['account_summary'], run, account_id, total_amount
    FROM account_marts WHERE build = 'merged'
    UNION ALL
    SELECT ['customer_summary'], run, customer_id, lifetime_transaction_amount
    FROM customer_marts WHERE build = 'merged'
    UNION ALL
    SELECT ['fraud_monitoring'], run, transaction_id, if(fraud_flag = 'NORMAL', 0, amount)
    FROM fraud_marts WHERE build = 'merged'
)
SELECT
    run_time, dataset, count(id) AS row_count, count(DISTINCT id) AS id_count,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS money_total
FROM (
    SELECT *, unnest([
        'stg_customers', 'stg_accounts', 'stg_transactions', 'customers_snapshot',
        'accounts_snapshot', 'dim_customers', 'dim_accounts', 'fact_transactions',
        'account_summary', 'customer_summary', 'fraud_monitoring'
    ]) AS dataset
    FROM refresh_runs
)
LEFT JOIN (SELECT unnest(datasets) AS dataset, * FROM contents) USING (run, dataset)
GROUP BY ALL
