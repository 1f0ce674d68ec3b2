WITH activity AS (
    SELECT unnest([account_id, related_account_id]) AS account_id, transaction_date
    FROM src_transactions
    WHERE transaction_status = 'COMPLETED'
)
SELECT
    account_id, customer_id, currency, balance, max(transaction_date) AS last_activity,
    (DATE '2025-05-01' - coalesce(last_activity, created_at)::DATE)::INTEGER AS idle_days
FROM src_accounts LEFT JOIN activity USING (account_id)
WHERE account_status = 'Active'
GROUP BY account_id, customer_id, currency, balance, created_at
HAVING idle_days > 60
