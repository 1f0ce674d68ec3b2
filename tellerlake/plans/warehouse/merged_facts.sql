-- The merged fact as it stands after each run.
-- uses: refresh_runs, transaction_events, account_versions
WITH
seen AS (
    SELECT
        run AS merged_in, run_time, transaction_id, account_id, transaction_type, amount,
        transaction_status, related_account_id, transaction_date, ingestion_timestamp,
        (run, source_lsn, kafka_partition, kafka_offset, ingestion_timestamp) AS precedence
    FROM transaction_events JOIN refresh_runs ON loaded_at < loaded_before
    WHERE transaction_id IS NOT NULL AND cdc_operation IS DISTINCT FROM 'd'
),
after_first AS (
    SELECT DISTINCT ON (transaction_id) * FROM seen WHERE merged_in = 1 ORDER BY precedence DESC
),
after_second AS (
    SELECT DISTINCT ON (transaction_id) * FROM (
        FROM after_first
        UNION ALL
        FROM seen WHERE merged_in = 2 AND (
            ingestion_timestamp > (SELECT max(ingestion_timestamp) FROM after_first)
            OR transaction_id NOT IN (SELECT transaction_id FROM after_first)
        )
    )
    ORDER BY precedence DESC
),
after_third AS (
    SELECT DISTINCT ON (transaction_id) * FROM (
        FROM after_second
        UNION ALL
        FROM seen WHERE merged_in = 3 AND (
            ingestion_timestamp > (SELECT max(ingestion_timestamp) FROM after_second)
            OR transaction_id NOT IN (SELECT transaction_id FROM after_second)
        )
    )
    ORDER BY precedence DESC
)
SELECT
    run, md5(f.transaction_id) AS transaction_sk, account_sk, f.transaction_id, f.account_id,
    customer_id, transaction_type, transaction_status, amount::DECIMAL(12, 2) AS amount,
    related_account_id, transaction_date, account_type, currency, f.ingestion_timestamp,
    run_time AS gold_load_timestamp
FROM (
    SELECT 1 AS run, * FROM after_first
    UNION ALL SELECT 2, * FROM after_second
    UNION ALL SELECT 3, * FROM after_third
) f
LEFT JOIN account_versions a
    ON a.account_id = f.account_id AND merged_in BETWEEN first_run AND last_run
