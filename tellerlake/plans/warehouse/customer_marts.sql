-- The customer mart for each build and run.
-- uses: refresh_runs, mart_inputs, customer_versions, account_versions
WITH holdings AS (
    SELECT run, customer_id, count(*) AS accounts, sum(balance) AS balance
    FROM account_versions JOIN refresh_runs ON run BETWEEN first_run AND last_run
    GROUP BY ALL
)
SELECT
    b.build, b.run,
    md5(c.customer_id || '-' || coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_'))
        AS customer_sk,
    c.customer_id, first_name, last_name, email, phone, created_at,
    coalesce(h.accounts, 0) AS total_accounts,
    coalesce(h.balance, 0)::DECIMAL(28, 2) AS current_total_balance,
    count(f.transaction_id) AS total_transactions,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS lifetime_transaction_amount,
    coalesce(sum(amount) FILTER (transaction_type = 'DEPOSIT'), 0)::DECIMAL(22, 2)
        AS total_deposits,
    coalesce(sum(amount) FILTER (transaction_type = 'WITHDRAWAL'), 0)::DECIMAL(22, 2)
        AS total_withdrawals,
    max(transaction_date) AS last_transaction
FROM (VALUES ('merged', 1), ('merged', 2), ('merged', 3), ('full', 3)) AS b(build, run)
JOIN customer_versions c ON b.run BETWEEN first_run AND last_run
LEFT JOIN holdings h ON h.run = b.run AND h.customer_id = c.customer_id
LEFT JOIN mart_inputs f ON f.build = b.build AND f.run = b.run AND f.customer_id = c.customer_id
GROUP BY ALL
