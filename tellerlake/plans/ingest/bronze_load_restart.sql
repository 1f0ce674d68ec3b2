-- uses: load_verdicts
SELECT
    table_name, rows_before,
    rows_before + coalesce(sum(rows_loaded), 0)::BIGINT AS rows_after,
    count(*) FILTER (status = 'SUCCESS') AS files_loaded,
    count(*) FILTER (status = 'FAILED') AS files_pending
FROM (
    SELECT 'BRONZE_CUSTOMERS_RAW' AS table_name, count(*) AS rows_before FROM bronze_customers
    UNION ALL SELECT 'BRONZE_ACCOUNTS_RAW', count(*) FROM bronze_accounts
    UNION ALL SELECT 'BRONZE_TRANSACTIONS_RAW', count(*) FROM bronze_transactions
)
LEFT JOIN load_verdicts USING (table_name)
GROUP BY table_name, rows_before
