-- uses: fact_transactions, scd2_full_history
WITH nearest AS (
    SELECT DISTINCT ON (transaction_id)
        transaction_id, v.customer_id, account_status, balance, version_number,
        valid_to IS NULL OR valid_to > transaction_date AS applies
    FROM fact_transactions f
    JOIN scd2_full_history v ON v.account_id = f.account_id AND valid_from <= transaction_date
    ORDER BY valid_from DESC, source_lsn DESC
)
SELECT
    transaction_id, account_id, amount, transaction_date,
    n.customer_id, account_status, balance, version_number
FROM fact_transactions LEFT JOIN (FROM nearest WHERE applies) n USING (transaction_id)
