-- Every account row of bronze with its typed fields.
-- uses: envelopes
SELECT
    try((event ->> '$.after.account_id')::DECIMAL(38, 0)::BIGINT) AS account_id,
    try((event ->> '$.after.customer_id')::DECIMAL(38, 0)::BIGINT) AS customer_id,
    event ->> '$.after.account_type' AS account_type,
    event ->> '$.after.account_status' AS account_status,
    event ->> '$.after.currency' AS currency,
    try((event ->> '$.after.balance')::DECIMAL(18, 2)) AS balance,
    try(regexp_replace(event ->> '$.after.created_at', '[+-]\d\d:\d\d$', '')::TIMESTAMP)
        AS created_at,
    try(regexp_replace(event ->> '$.after.updated_at', '[+-]\d\d:\d\d$', '')::TIMESTAMP)
        AS updated_at,
    coalesce(
        account_id,
        try((event ->> '$.before.account_id')::DECIMAL(38, 0)::BIGINT),
        try((message_key ->> '$.account_id')::DECIMAL(38, 0)::BIGINT)
    ) AS row_id,
    *
FROM envelopes
WHERE table_name = 'accounts'
