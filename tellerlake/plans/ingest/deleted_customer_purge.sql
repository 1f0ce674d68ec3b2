-- uses: customer_events, stg_accounts, stg_transactions
WITH
customers AS (SELECT row_id FROM customer_events WHERE cdc_operation = 'd'),
accounts AS (SELECT account_id FROM stg_accounts WHERE customer_id IN (FROM customers)),
transactions AS (SELECT transaction_id FROM stg_transactions WHERE account_id IN (FROM accounts)),
judged(table_name, id, purged) AS (
    SELECT table_name, row_id::VARCHAR, row_id IN (FROM customers) FROM customer_events
    UNION ALL SELECT table_name, row_id, row_id IN (FROM accounts) FROM account_events
    UNION ALL SELECT table_name, row_id, row_id IN (FROM transactions) FROM transaction_events
)
SELECT
    table_name,
    count(DISTINCT id) FILTER (purged) AS purged_ids,
    count(*) FILTER (purged) AS removed_rows,
    count(judged.table_name) FILTER (purged IS NOT TRUE) AS kept_rows
FROM (VALUES ('customers'), ('accounts'), ('transactions')) AS feeds(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
