-- Both sides are taken apart into one row per key and column, with the value as text.
-- uses: bronze_rows, stream_landing
WITH
layouts(table_name, key_name, column_names) AS (VALUES
    ('customers', 'customer_id',
        ['first_name', 'last_name', 'email', 'phone', 'created_at', 'updated_at']),
    ('accounts', 'account_id',
        ['customer_id', 'account_type', 'account_status', 'currency', 'balance', 'created_at',
         'updated_at']),
    ('transactions', 'transaction_id',
        ['account_id', 'transaction_type', 'amount', 'related_account_id', 'transaction_status',
         'transaction_date'])
),
messages AS (
    SELECT
        coalesce(table_name, regexp_extract(kafka_topic, '^banking\.public\.(.*)', 1))
            AS table_name,
        kafka_partition, kafka_offset,
        CASE WHEN json_valid(payload) THEN payload END AS event,
        CASE WHEN json_valid(kafka_key) THEN kafka_key END AS message_key
    FROM (
        FROM bronze_rows
        UNION ALL BY NAME FROM landing_records
        UNION ALL BY NAME FROM stream_landing
    )
),
replica AS (
    SELECT
        table_name,
        list_any_value(list_transform(
            [event ->> ('$.after.' || key_name), event ->> ('$.before.' || key_name),
             message_key ->> ('$.' || key_name)],
            lambda id: if(
                table_name = 'transactions', id, try(id::DECIMAL(38, 0)::BIGINT)::VARCHAR
            )
        )) AS row_id,
        event -> '$.after' AS contents,
        (event ->> '$.op') IS NOT DISTINCT FROM 'd' AS deleted
    FROM messages JOIN layouts USING (table_name)
    WHERE row_id IS NOT NULL AND (deleted OR json_type(contents) = 'OBJECT')
    QUALIFY NOT deleted AND 1 = row_number() OVER (
        PARTITION BY table_name, row_id
        ORDER BY
            try((event ->> '$.source.lsn')::DECIMAL(38, 0)::BIGINT) DESC NULLS LAST,
            kafka_partition DESC, kafka_offset DESC
    )
),
sides(side, table_name, row_id, contents) AS (
    SELECT 'replica', table_name, row_id, contents FROM replica
    UNION ALL SELECT 'source', 'customers', customer_id, to_json(c) FROM src_customers c
    UNION ALL SELECT 'source', 'accounts', account_id, to_json(a) FROM src_accounts a
    UNION ALL SELECT 'source', 'transactions', transaction_id, to_json(t) FROM src_transactions t
),
cells AS (
    SELECT
        *,
        contents ->> ('$.' || name) AS given,
        CASE
            WHEN ends_with(name, '_id') THEN try(given::DECIMAL(38, 0)::BIGINT)::VARCHAR
            WHEN name IN ('balance', 'amount') THEN try(given::DECIMAL(18, 2))::VARCHAR
            WHEN name IN ('created_at', 'updated_at', 'transaction_date')
                THEN try(regexp_replace(given, '[+-]\d\d:\d\d$', '')::TIMESTAMP)::VARCHAR
            ELSE given
        END AS typed
    FROM (
        SELECT *, unnest(column_names) AS name, generate_subscripts(column_names, 1) AS place
        FROM sides JOIN layouts USING (table_name)
    )
),
findings AS (
    SELECT
        table_name, row_id, finding,
        string_agg(name, ',' ORDER BY place) FILTER (differs) AS differing_columns
    FROM (
        SELECT
            table_name, row_id, name, place, count(DISTINCT [typed]) > 1 AS differs,
            if(count(*) = 2, 'different', if(min(side) = 'source', 'missing', 'extra')) AS finding
        FROM cells
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    table_name,
    if(finding = 'different' AND differing_columns IS NULL, 'equal', finding) AS finding,
    differing_columns, count(*) AS row_count
FROM findings
GROUP BY ALL
