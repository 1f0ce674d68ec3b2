WITH
completed AS (FROM src_transactions WHERE transaction_status = 'COMPLETED'),
medians AS (
    SELECT account_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM completed
    GROUP BY account_id
    HAVING count(*) >= 10
),
deviations AS (
    SELECT
        account_id, median_amount,
        list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18, 2)
            AS median_deviation
    FROM completed JOIN medians USING (account_id)
    GROUP BY account_id, median_amount
)
SELECT
    transaction_id, account_id, amount, median_amount, median_deviation,
    (amount - median_amount)::DOUBLE / median_deviation::DOUBLE AS score
FROM completed JOIN deviations USING (account_id)
WHERE median_deviation > 0 AND amount - median_amount > 10 * median_deviation
