-- uses: scd2_full_history
SELECT
    v.account_id, v.source_lsn,
    concat_ws(
        ',',
        if(v.customer_id IS DISTINCT FROM p.customer_id, 'customer_id', NULL),
        if(v.account_type IS DISTINCT FROM p.account_type, 'account_type', NULL),
        if(v.account_status IS DISTINCT FROM p.account_status, 'account_status', NULL),
        if(v.currency IS DISTINCT FROM p.currency, 'currency', NULL),
        if(v.balance IS DISTINCT FROM p.balance, 'balance', NULL)
    ) AS changed_columns,
    v.updated_at, p.updated_at AS previous_updated_at,
    CASE
        WHEN v.updated_at IS NULL OR p.updated_at IS NULL THEN 'no_time'
        WHEN v.updated_at = p.updated_at THEN 'same_time'
        WHEN v.updated_at < p.updated_at THEN 'earlier_time'
    END AS reason
FROM scd2_full_history v
JOIN scd2_full_history p ON p.account_id = v.account_id AND p.version_number = v.version_number - 1
WHERE changed_columns <> '' AND reason IS NOT NULL
