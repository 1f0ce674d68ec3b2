-- uses: fact_incremental_merge, fact_transactions
SELECT
    transaction_id,
    concat_ws(
        ',',
        if(m.account_id IS DISTINCT FROM r.account_id, 'account_id', NULL),
        if(m.customer_id IS DISTINCT FROM r.customer_id, 'customer_id', NULL),
        if(m.transaction_type IS DISTINCT FROM r.transaction_type, 'transaction_type', NULL),
        if(m.transaction_status IS DISTINCT FROM r.transaction_status, 'transaction_status', NULL),
        if(m.amount IS DISTINCT FROM r.amount, 'amount', NULL),
        if(m.related_account_id IS DISTINCT FROM r.related_account_id, 'related_account_id', NULL),
        if(m.transaction_date IS DISTINCT FROM r.transaction_date, 'transaction_date', NULL),
        if(m.account_type IS DISTINCT FROM r.account_type, 'account_type', NULL),
        if(m.currency IS DISTINCT FROM r.currency, 'currency', NULL)
    ) AS differing_columns,
    m.customer_id AS merged_customer_id, r.customer_id AS rebuilt_customer_id,
    m.transaction_status AS merged_status, r.transaction_status AS rebuilt_status
FROM fact_incremental_merge m JOIN fact_transactions r USING (transaction_id)
WHERE differing_columns <> ''
