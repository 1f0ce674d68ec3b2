-- uses: envelopes
WITH
known AS (
    SELECT 'customers' AS table_name, column_name AS member_name FROM (DESCRIBE src_customers)
    UNION ALL SELECT 'accounts', column_name FROM (DESCRIBE src_accounts)
    UNION ALL SELECT 'transactions', column_name FROM (DESCRIBE src_transactions)
),
members AS (
    SELECT
        table_name, ingestion_timestamp,
        unnest(json_keys(event, '$.after')) AS member_name,
        unnest(json_type(event, '$.after.*')) AS type
    FROM envelopes
    WHERE has_after
)
SELECT
    table_name, member_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
        ELSE 'number'
    END AS json_type,
    count(*) AS event_rows,
    min(ingestion_timestamp) AS first_seen, max(ingestion_timestamp) AS last_seen,
    count(known.member_name) > 0 AS is_known
FROM members LEFT JOIN known USING (table_name, member_name)
GROUP BY ALL
