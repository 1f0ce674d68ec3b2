-- uses: account_changes
SELECT
    account_id, customer_id, account_type, account_status, currency, balance, created_at,
    updated_at, source_lsn
FROM account_changes
QUALIFY 1 = row_number() OVER (PARTITION BY account_id ORDER BY precedence DESC) AND NOT deleted
