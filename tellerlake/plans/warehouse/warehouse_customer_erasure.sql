-- uses: purged_ids, stg_customers, dim_customers, dim_accounts, fact_incremental_merge
WITH
gone_customers AS (SELECT id::BIGINT FROM purged_ids WHERE kind = 'customer'),
gone_accounts AS (SELECT id::BIGINT FROM purged_ids WHERE kind = 'account'),
fact AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, date_trunc('hour', transaction_date)) AS crowd
    FROM fact_incremental_merge
    WHERE transaction_id NOT IN (SELECT id FROM purged_ids WHERE kind = 'transaction')
),
contents(datasets, kind, id, cleared, money) AS (
    SELECT ['stg_customers'], 'customer', customer_id::VARCHAR, false, 0::DECIMAL(28, 2)
    FROM stg_customers
    UNION ALL
    SELECT ['stg_accounts'], 'account', account_id, false, balance FROM stg_accounts
    UNION ALL
    SELECT ['stg_transactions'], 'transaction', transaction_id, false, amount FROM stg_transactions
    UNION ALL
    SELECT ['customers_snapshot', 'dim_customers'], 'customer', customer_id, false, 0
    FROM dim_customers
    UNION ALL
    SELECT
        ['accounts_snapshot', 'dim_accounts'], 'account', account_id,
        customer_id IN (FROM gone_customers), balance
    FROM dim_accounts
    UNION ALL
    SELECT
        ['fact_transactions'], 'transaction', transaction_id,
        customer_id IN (FROM gone_customers) OR related_account_id IN (FROM gone_accounts), amount
    FROM fact_incremental_merge
    UNION ALL
    SELECT
        ['customer_summary'], 'customer', customer_id, false,
        (SELECT sum(amount) FROM fact WHERE fact.customer_id = dim_customers.customer_id)
    FROM dim_customers WHERE is_current
    UNION ALL
    SELECT
        ['account_summary'], 'account', account_id, customer_id IN (FROM gone_customers),
        (SELECT sum(amount) FROM fact WHERE fact.account_id = dim_accounts.account_id)
    FROM dim_accounts WHERE is_current
    UNION ALL
    SELECT
        ['fraud_monitoring'], 'transaction', transaction_id, f.customer_id IN (FROM gone_customers),
        if(
            f.amount >= 10000
            OR crowd >= 10 AND f.account_id IS NOT NULL AND f.transaction_date IS NOT NULL,
            f.amount, 0
        )
    FROM fact_incremental_merge f LEFT JOIN fact USING (transaction_id)
)
SELECT
    dataset,
    count(*) FILTER (removed) AS removed_rows,
    count(*) FILTER (cleared AND NOT removed) AS cleared_rows,
    count(*) FILTER (NOT removed) AS row_count,
    count(DISTINCT id) FILTER (NOT removed) AS id_count,
    coalesce(sum(money) FILTER (NOT removed), 0)::DECIMAL(28, 2) AS money_total
FROM (
    SELECT unnest(datasets) AS dataset, contents.*, purged_ids.id IS NOT NULL AS removed
    FROM contents LEFT JOIN purged_ids USING (kind, id)
)
GROUP BY dataset
