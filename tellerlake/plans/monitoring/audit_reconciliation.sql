-- uses: bronze_rows
WITH
attempts AS (SELECT DISTINCT * FROM load_audit),
paths AS (
    SELECT source_file AS path FROM bronze_rows
    UNION SELECT source_path FROM attempts WHERE status = 'SUCCESS'
),
counted AS (
    SELECT
        path,
        (SELECT count(*) FROM bronze_rows WHERE source_file = path) AS found,
        (SELECT sum(rows_loaded) FROM attempts WHERE source_path = path AND status = 'SUCCESS')
            AS claimed,
        (SELECT count(*) FROM attempts WHERE source_path = path AND status = 'FAILED') AS failures
    FROM paths
)
SELECT
    path AS source_path,
    if(claimed IS NULL, 'unaudited', if(found > claimed, 'surplus', 'short')) AS finding,
    found AS bronze_rows, claimed::BIGINT AS audited_rows, failures AS failed_attempts
FROM counted
WHERE claimed IS DISTINCT FROM found
