-- uses: refresh_runs, account_changes
WITH RECURSIVE
present AS (
    SELECT
        run, account_id, customer_id, account_type, account_status, currency, balance, created_at,
        updated_at
    FROM account_changes JOIN refresh_runs ON loaded_at < loaded_before
    QUALIFY 1 = row_number() OVER (PARTITION BY run, account_id ORDER BY precedence DESC)
        AND NOT deleted
),
open_versions(run, account_id, first_run, valid_from) AS (
    SELECT run, account_id, run, updated_at
    FROM present s ANTI JOIN present p ON p.account_id = s.account_id AND p.run = s.run - 1
    UNION ALL
    SELECT
        s.run, s.account_id,
        if(s.updated_at > o.valid_from, s.run, o.first_run),
        if(s.updated_at > o.valid_from, s.updated_at, o.valid_from)
    FROM open_versions o JOIN present s ON s.account_id = o.account_id AND s.run = o.run + 1
)
SELECT
    s.* EXCLUDE (run),
    s.updated_at AS valid_from, coalesce(successor.updated_at, r.run_time) AS valid_to,
    successor.run IS NULL AND r.run IS NOT NULL AS closed_by_delete
FROM (SELECT account_id, first_run, max(run) AS last_run FROM open_versions GROUP BY ALL) v
JOIN present s ON s.account_id = v.account_id AND s.run = first_run
LEFT JOIN present successor ON successor.account_id = v.account_id AND successor.run = last_run + 1
LEFT JOIN refresh_runs r ON r.run = last_run + 1
