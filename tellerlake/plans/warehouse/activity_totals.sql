-- The fact summed up by account and, separately, by customer.
-- uses: fact_transactions
SELECT
    grouping(account_id) = 0 AS by_account, account_id, customer_id,
    count(*) AS total_transactions,
    sum(amount)::DECIMAL(22, 2) AS total_amount,
    -- In whole millionths, as dividing decimals would give a double.
    (
        sign(sum(amount))
        * (((abs(sum(amount)) * 2000000)::HUGEINT + count(amount)) // nullif(2 * count(amount), 0))
            ::DECIMAL(30, 0)
        * 0.000001
    )::DECIMAL(16, 6) AS avg_transaction,
    sum(if(transaction_type = 'DEPOSIT', amount, 0))::DECIMAL(22, 2) AS deposits,
    sum(if(transaction_type = 'WITHDRAWAL', amount, 0))::DECIMAL(22, 2) AS withdrawals,
    max(transaction_date) AS last_transaction
FROM fact_transactions
GROUP BY GROUPING SETS (account_id, customer_id)
