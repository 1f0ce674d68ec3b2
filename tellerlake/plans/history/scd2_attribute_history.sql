-- uses: scd2_full_history
WITH
marked AS (
    SELECT
        *,
        lag((customer_id, account_type, account_status, currency, ended_by_delete))
            OVER (PARTITION BY account_id ORDER BY source_lsn)
            IS DISTINCT FROM (customer_id, account_type, account_status, currency, false) AS opens
    FROM scd2_full_history
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY source_lsn) AS period_number
    FROM marked
)
SELECT
    account_id, period_number, customer_id, account_type, account_status, currency,
    first(valid_from ORDER BY source_lsn) AS valid_from,
    last(valid_to ORDER BY source_lsn) AS valid_to,
    count(*) AS versions
FROM numbered
GROUP BY ALL
