WITH
judged AS (
    SELECT
        amount,
        if(transaction_date IS NULL, 0, count(*) OVER (
            PARTITION BY account_id, date_trunc('hour', transaction_date)
        )) AS per_hour,
        (SELECT bool_or(is_fraud) FROM fraud_reviews r WHERE r.transaction_id = t.transaction_id)
            AS is_fraud
    FROM src_transactions t
),
trials AS (
    SELECT *, unnest([3, 5, 10, 20]) AS high_frequency
    FROM (SELECT *, unnest([1000, 2500, 5000, 9000, 10000, 25000]) AS high_value FROM judged)
)
SELECT
    high_value, high_frequency,
    count(*) FILTER (hit) AS flagged,
    count(is_fraud) FILTER (hit) AS reviewed,
    count(*) FILTER (hit AND is_fraud) AS confirmed,
    count(*) FILTER (NOT hit AND is_fraud) AS missed,
    confirmed / nullif(reviewed, 0) AS precision,
    confirmed / nullif(confirmed + missed, 0) AS recall
FROM (SELECT *, amount >= high_value OR per_hour >= high_frequency AS hit FROM trials)
GROUP BY high_value, high_frequency
