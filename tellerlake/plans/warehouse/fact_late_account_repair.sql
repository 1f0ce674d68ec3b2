-- uses: fact_incremental_merge, dim_accounts
SELECT
    transaction_id, f.account_id,
    coalesce(f.account_sk, a.account_sk) AS account_sk,
    if(f.account_sk IS NULL, a.customer_id, f.customer_id) AS customer_id,
    if(f.account_sk IS NULL, a.account_type, f.account_type) AS account_type,
    if(f.account_sk IS NULL, a.currency, f.currency) AS currency,
    amount,
    if(f.account_sk IS NULL AND a.is_current, TIMESTAMP '2025-05-02', gold_load_timestamp)
        AS gold_load_timestamp,
    f.account_sk IS NULL AND a.account_sk IS NOT NULL AS repaired
FROM fact_incremental_merge f
LEFT JOIN dim_accounts a ON a.account_id = f.account_id AND is_current
