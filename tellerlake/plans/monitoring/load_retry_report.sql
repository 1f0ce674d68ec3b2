WITH histories AS (
    SELECT
        table_name, count(*) AS tries, min(started_at) AS began,
        min(started_at) FILTER (status = 'SUCCESS') AS succeeded,
        CASE
            WHEN succeeded IS NULL THEN 'stuck'
            WHEN min(started_at) FILTER (status = 'FAILED') < succeeded THEN 'recovered'
            ELSE 'clean'
        END AS fate
    FROM (SELECT DISTINCT * FROM load_audit)
    GROUP BY table_name, source_path
)
SELECT
    table_name, began::DATE AS first_attempt_date, count(*) AS files,
    sum(tries)::BIGINT AS attempts,
    count(*) FILTER (fate = 'clean') AS clean_files,
    count(*) FILTER (fate = 'recovered') AS recovered_files,
    count(*) FILTER (fate = 'stuck') AS stuck_files,
    max(epoch_us(succeeded) - epoch_us(began)) FILTER (fate = 'recovered') / 1e6
        AS max_recovery_seconds
FROM histories
GROUP BY ALL
