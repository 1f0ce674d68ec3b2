-- uses: scd2_full_history
SELECT
    account_id, day::DATE AS balance_date, balance AS closing_balance, customer_id, account_status,
    currency, count(*) FILTER (valid_from >= day) OVER candidates AS changes
FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) AS days(day)
JOIN scd2_full_history ON valid_from < day + INTERVAL 1 DAY
WINDOW candidates AS (PARTITION BY account_id, day)
QUALIFY 1 = row_number() OVER (candidates ORDER BY valid_from DESC, source_lsn DESC)
    AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
