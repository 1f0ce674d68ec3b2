-- uses: completed_transfers
WITH RECURSIVE trails(account_id, legs, arrived_at) AS (
    SELECT receiver, 1, sent_at
    FROM completed_transfers
    WHERE sent_at IS NOT NULL
        AND transaction_id IN (SELECT transaction_id FROM fraud_reviews WHERE is_fraud)
    UNION
    SELECT receiver, legs + 1, sent_at
    FROM trails JOIN completed_transfers ON sender = account_id AND sent_at > arrived_at
    WHERE legs < 4
)
SELECT account_id, min(legs) AS hops, min(arrived_at) AS reached_at
FROM trails
GROUP BY account_id
