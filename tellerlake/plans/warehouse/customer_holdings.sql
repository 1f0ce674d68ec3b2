-- uses: dim_accounts
SELECT customer_id, count(*) AS total_accounts, sum(balance)::DECIMAL(28, 2) AS total_balance
FROM dim_accounts
WHERE is_current
GROUP BY customer_id
