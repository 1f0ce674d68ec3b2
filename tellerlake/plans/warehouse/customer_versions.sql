-- Customer history, traced run by run, with the runs during which each version was open.
-- uses: refresh_runs, customer_states
WITH RECURSIVE
present AS (FROM customer_states WHERE cdc_operation IS DISTINCT FROM 'd'),
open_versions(run, customer_id, first_run, valid_from) AS (
    SELECT run, customer_id, run, updated_at
    FROM present s ANTI JOIN present p ON p.customer_id = s.customer_id AND p.run = s.run - 1
    UNION ALL
    SELECT
        s.run, s.customer_id,
        if(s.updated_at > o.valid_from, s.run, o.first_run),
        if(s.updated_at > o.valid_from, s.updated_at, o.valid_from)
    FROM open_versions o JOIN present s ON s.customer_id = o.customer_id AND s.run = o.run + 1
)
SELECT
    first_run, last_run, s.* EXCLUDE (run),
    s.updated_at AS valid_from, coalesce(successor.updated_at, r.run_time) AS valid_to
FROM (SELECT customer_id, first_run, max(run) AS last_run FROM open_versions GROUP BY ALL) v
JOIN present s ON s.customer_id = v.customer_id AND s.run = first_run
LEFT JOIN present successor
    ON successor.customer_id = v.customer_id AND successor.run = last_run + 1
LEFT JOIN refresh_runs r ON r.run = last_run + 1
