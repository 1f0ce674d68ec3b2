-- The account mart for each build and run.
-- uses: mart_inputs, account_versions
SELECT
    b.build, b.run, a.account_sk, a.account_id, a.customer_id, a.account_type, account_status,
    a.currency, balance, created_at,
    count(f.transaction_id) AS total_transactions,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
    -- In whole millionths, as dividing decimals would give a double.
    coalesce(
        sign(sum(amount))
        * (((abs(sum(amount)) * 2000000)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0))
            ::DECIMAL(30, 0)
        * 0.000001,
        0
    )::DECIMAL(16, 6) AS avg_transaction,
    coalesce(sum(amount) FILTER (transaction_type = 'DEPOSIT'), 0)::DECIMAL(22, 2) AS deposits,
    coalesce(sum(amount) FILTER (transaction_type = 'WITHDRAWAL'), 0)::DECIMAL(22, 2)
        AS withdrawals,
    max(transaction_date) AS last_transaction
FROM (VALUES ('merged', 1), ('merged', 2), ('merged', 3), ('full', 3)) AS b(build, run)
JOIN account_versions a ON b.run BETWEEN first_run AND last_run
LEFT JOIN mart_inputs f ON f.build = b.build AND f.run = b.run AND f.account_id = a.account_id
GROUP BY ALL
