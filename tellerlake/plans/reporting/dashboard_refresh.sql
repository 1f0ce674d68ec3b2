-- uses: customer_marts, account_marts, fraud_marts
WITH
customer_page AS (
    SELECT
        run, count(*) AS customers, count(*) FILTER (total_transactions > 0) AS active_customers,
        sum(current_total_balance) AS total_balance,
        sum(lifetime_transaction_amount) AS customer_amount
    FROM customer_marts WHERE build = 'merged' GROUP BY run
),
account_page AS (
    SELECT
        run, count(*) AS accounts, count(*) FILTER (total_transactions = 0) AS idle_accounts,
        sum(deposits) AS deposits, sum(withdrawals) AS withdrawals
    FROM account_marts WHERE build = 'merged' GROUP BY run
),
fraud_page AS (
    SELECT
        run, count(*) AS flagged, sum(amount) AS flagged_amount,
        count(*) FILTER (transaction_id IN (
            SELECT transaction_id FROM fraud_reviews
            WHERE is_fraud AND (isinf(loaded_before) OR reviewed_at < loaded_before)
        )) AS confirmed
    FROM fraud_marts JOIN refresh_runs USING (run)
    WHERE build = 'merged' AND fraud_flag <> 'NORMAL' GROUP BY run
),
trend_page AS (
    SELECT
        run, count(*) AS transactions, count(*) FILTER (transaction_status = 'FAILED') AS failed,
        sum(amount) FILTER (transaction_status = 'COMPLETED') AS completed_amount
    FROM merged_facts WHERE transaction_date IS NOT NULL GROUP BY run
)
SELECT
    run_time,
    coalesce(COLUMNS(['customers', 'active_customers']), 0),
    coalesce(COLUMNS(['total_balance', 'customer_amount']), 0)::DECIMAL(28, 2),
    coalesce(COLUMNS(['accounts', 'idle_accounts']), 0),
    coalesce(COLUMNS(['deposits', 'withdrawals']), 0)::DECIMAL(28, 2),
    coalesce(flagged, 0) AS flagged,
    coalesce(flagged_amount, 0)::DECIMAL(28, 2) AS flagged_amount,
    coalesce(COLUMNS(['confirmed', 'transactions', 'failed']), 0),
    coalesce(completed_amount, 0)::DECIMAL(28, 2) AS completed_amount
FROM refresh_runs
LEFT JOIN customer_page USING (run)
LEFT JOIN account_page USING (run)
LEFT JOIN fraud_page USING (run)
LEFT JOIN trend_page USING (run)
