-- uses: customer_summary
SELECT
    date_trunc('month', created_at)::DATE AS joined_month, count(*) AS customers,
    count(*) FILTER (total_accounts > 0) AS account_holders,
    count(*) FILTER (total_transactions > 0) AS active_customers,
    sum(total_accounts)::BIGINT AS accounts,
    sum(current_total_balance)::DECIMAL(28, 2) AS total_balance,
    sum(lifetime_transaction_amount)::DECIMAL(28, 2) AS total_amount,
    list_sort(list(current_total_balance))[(count(*) + 1) // 2] AS median_balance
FROM customer_summary
GROUP BY joined_month
