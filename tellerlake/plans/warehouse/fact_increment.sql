-- uses: merged_facts
SELECT
    next.* EXCLUDE (run),
    CASE
        WHEN stored.transaction_id IS NOT NULL THEN 'update'
        WHEN next.ingestion_timestamp <= (
            SELECT max(ingestion_timestamp) FROM merged_facts WHERE run = 2
        ) THEN 'late_insert'
        ELSE 'insert'
    END AS change
FROM merged_facts next
LEFT JOIN merged_facts stored ON stored.transaction_id = next.transaction_id AND stored.run = 2
WHERE next.run = 3 AND next.gold_load_timestamp = TIMESTAMP '2025-05-01'
