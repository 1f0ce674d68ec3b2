-- uses: stream_landing
WITH
messages AS (
    SELECT
        kafka_partition, kafka_offset,
        CASE WHEN json_valid(payload) THEN payload END AS event,
        CASE WHEN json_valid(kafka_key) THEN kafka_key END AS message_key
    FROM (
        FROM bronze_accounts
        UNION ALL BY NAME FROM landing_records WHERE kafka_topic = 'banking.public.accounts'
        UNION ALL BY NAME FROM stream_landing WHERE kafka_topic = 'banking.public.accounts'
    )
),
replica AS (
    SELECT
        coalesce(
            try((event ->> '$.after.account_id')::DECIMAL(38, 0)::BIGINT),
            try((event ->> '$.before.account_id')::DECIMAL(38, 0)::BIGINT),
            try((message_key ->> '$.account_id')::DECIMAL(38, 0)::BIGINT)
        ) AS account_id,
        try((event ->> '$.after.customer_id')::DECIMAL(38, 0)::BIGINT) AS customer_id,
        event ->> '$.after.account_type' AS account_type,
        event ->> '$.after.account_status' AS account_status,
        event ->> '$.after.currency' AS currency,
        try((event ->> '$.after.balance')::DECIMAL(18, 2)) AS balance,
        try(regexp_replace(event ->> '$.after.created_at', '[+-]\d\d:\d\d$', '')::TIMESTAMP)
            AS created_at,
        try(regexp_replace(event ->> '$.after.updated_at', '[+-]\d\d:\d\d$', '')::TIMESTAMP)
            AS updated_at,
        try((event ->> '$.source.lsn')::DECIMAL(38, 0)::BIGINT) AS source_lsn,
        (event ->> '$.op') IS NOT DISTINCT FROM 'd' AS deleted
    FROM messages
    WHERE account_id IS NOT NULL AND (deleted OR json_type(event, '$.after') = 'OBJECT')
    QUALIFY NOT deleted AND 1 = row_number() OVER (
        PARTITION BY account_id
        ORDER BY source_lsn DESC NULLS LAST, kafka_partition DESC, kafka_offset DESC
    )
),
compared AS (
    SELECT
        account_id,
        if(r.account_id IS NULL, 'missing', if(s.account_id IS NULL, 'extra', 'different'))
            AS finding,
        CASE WHEN finding = 'different' THEN concat_ws(
            ',',
            if(s.customer_id IS DISTINCT FROM r.customer_id, 'customer_id', NULL),
            if(s.account_type IS DISTINCT FROM r.account_type, 'account_type', NULL),
            if(s.account_status IS DISTINCT FROM r.account_status, 'account_status', NULL),
            if(s.currency IS DISTINCT FROM r.currency, 'currency', NULL),
            if(s.balance IS DISTINCT FROM r.balance, 'balance', NULL),
            if(s.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
            if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL)
        ) END AS differing_columns,
        s.balance AS source_balance, r.balance AS replica_balance
    FROM src_accounts s FULL JOIN replica r USING (account_id)
)
FROM compared
WHERE differing_columns IS DISTINCT FROM ''
