-- uses: customer_change_trail
SELECT
    transaction_id, account_id, customer_id, amount, transaction_date,
    count(*) AS contact_changes, max(changed_at) AS last_change
FROM src_transactions
JOIN src_accounts USING (account_id)
JOIN customer_change_trail USING (customer_id)
WHERE transaction_type IN ('WITHDRAWAL', 'TRANSFER') AND amount >= 5000
    AND column_name IN ('email', 'phone')
    AND changed_at BETWEEN transaction_date - INTERVAL 24 HOUR AND transaction_date
GROUP BY ALL
