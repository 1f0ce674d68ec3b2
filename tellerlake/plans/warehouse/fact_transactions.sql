-- uses: standing_transactions, dim_accounts
SELECT
    md5(transaction_id) AS transaction_sk, account_sk, transaction_id, account_id, customer_id,
    transaction_type, transaction_status, amount::DECIMAL(12, 2) AS amount, related_account_id,
    transaction_date, account_type, currency, ingestion_timestamp,
    TIMESTAMP '2025-05-01' AS gold_load_timestamp
FROM standing_transactions LEFT JOIN (FROM dim_accounts WHERE is_current) USING (account_id)
