-- The edges of the transfer network.
SELECT
    transaction_id, account_id AS sender, related_account_id AS receiver, amount,
    transaction_date AS sent_at
FROM src_transactions
WHERE transaction_type = 'TRANSFER' AND transaction_status = 'COMPLETED'
    AND related_account_id IS NOT NULL
