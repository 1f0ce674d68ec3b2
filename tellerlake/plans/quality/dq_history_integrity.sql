-- uses: dim_customers, dim_accounts
WITH versions AS (
    SELECT
        *,
        max(coalesce(effective_to, TIMESTAMP 'infinity')) OVER (
            PARTITION BY dataset, row_id
            ORDER BY effective_from NULLS FIRST, effective_to NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM (
        SELECT 'dim_customers' AS dataset, customer_id AS row_id, effective_from, effective_to
        FROM dim_customers
        UNION ALL SELECT 'dim_accounts', account_id, effective_from, effective_to FROM dim_accounts
    )
)
SELECT
    dataset, row_id, effective_from, effective_to,
    CASE
        WHEN effective_from IS NULL THEN 'no_start'
        WHEN effective_to < effective_from THEN 'inverted'
        WHEN effective_from < covered_until THEN 'overlap'
        WHEN effective_from > covered_until THEN 'gap'
    END AS finding
FROM versions
WHERE finding IS NOT NULL
