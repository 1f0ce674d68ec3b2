WITH completed AS (FROM src_transactions WHERE transaction_status = 'COMPLETED')
SELECT
    o.transaction_id AS outflow_id, i.transaction_id AS inflow_id, o.account_id,
    o.amount AS outflow_amount, i.amount AS inflow_amount,
    o.transaction_date AS outflow_time, i.transaction_date AS inflow_time
FROM completed o
JOIN completed i ON i.related_account_id = o.account_id AND i.transaction_date < o.transaction_date
WHERE o.transaction_type IN ('WITHDRAWAL', 'TRANSFER')
    AND i.transaction_type = 'TRANSFER' AND i.amount >= 1000
QUALIFY 1 = row_number() OVER (PARTITION BY outflow_id ORDER BY inflow_time DESC, inflow_id DESC)
    AND outflow_time <= inflow_time + INTERVAL 24 HOUR
    AND outflow_amount BETWEEN 0.9 * inflow_amount AND inflow_amount
