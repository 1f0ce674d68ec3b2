-- uses: account_versions
SELECT
    account_sk, account_id, customer_id, account_type, account_status, currency, balance,
    created_at, updated_at,
    valid_from AS effective_from, valid_to AS effective_to, valid_to IS NULL AS is_current
FROM account_versions
