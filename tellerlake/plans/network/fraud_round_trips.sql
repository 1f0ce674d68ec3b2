-- uses: completed_transfers
WITH legs AS (FROM completed_transfers WHERE amount >= 1000 AND sender <> receiver)
SELECT
    a.transaction_id AS first_id, b.transaction_id AS second_id, c.transaction_id AS third_id,
    a.sender AS origin_account_id, a.sent_at AS started_at, c.sent_at AS returned_at,
    least(a.amount, b.amount, c.amount) AS cycled_amount
FROM legs a
JOIN legs b ON b.sender = a.receiver AND b.sent_at > a.sent_at
JOIN legs c ON c.sender = b.receiver AND c.sent_at > b.sent_at AND c.receiver = a.sender
WHERE c.sent_at <= a.sent_at + INTERVAL 72 HOUR
