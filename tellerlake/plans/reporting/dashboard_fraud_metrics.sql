-- uses: fraud_monitoring
WITH flagged AS (
    SELECT
        *, transaction_date::DATE AS activity_date,
        transaction_id IN (SELECT transaction_id FROM fraud_reviews WHERE is_fraud IS NOT NULL)
            AS decided,
        transaction_id IN (SELECT transaction_id FROM fraud_reviews WHERE is_fraud) AS fraudulent
    FROM fraud_monitoring
)
SELECT
    activity_date, fraud_flag, count(*) AS transactions, count(DISTINCT account_id) AS accounts,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY activity_date) AS share_of_day,
    count(*) FILTER (decided) AS reviewed, count(*) FILTER (fraudulent) AS confirmed
FROM flagged
GROUP BY activity_date, fraud_flag
