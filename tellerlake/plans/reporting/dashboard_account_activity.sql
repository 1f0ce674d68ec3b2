-- uses: account_summary
SELECT
    grouping(account_type, account_status, currency)::INTEGER AS rollup_level,
    account_type, account_status, currency, count(*) AS accounts,
    count(*) FILTER (total_transactions = 0) AS idle_accounts,
    coalesce(sum(balance), 0)::DECIMAL(28, 2) AS total_balance,
    sum(total_transactions)::BIGINT AS total_transactions,
    sum(deposits)::DECIMAL(28, 2) AS deposits, sum(withdrawals)::DECIMAL(28, 2) AS withdrawals
FROM account_summary
GROUP BY CUBE (account_type, account_status, currency)
HAVING count(*) > 0
