-- uses: stg_accounts
SELECT
    account_id, customer_id, account_type, account_status, currency, balance, created_at,
    updated_at, cdc_operation, source_lsn
FROM stg_accounts
