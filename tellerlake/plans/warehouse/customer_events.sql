-- Every customer row of bronze with its typed fields.
-- uses: envelopes
SELECT
    try((event ->> '$.after.customer_id')::DECIMAL(38, 0)::BIGINT) AS customer_id,
    event ->> '$.after.first_name' AS first_name,
    event ->> '$.after.last_name' AS last_name,
    event ->> '$.after.email' AS email,
    event ->> '$.after.phone' AS phone,
    try(regexp_replace(event ->> '$.after.created_at', '[+-]\d\d:\d\d$', '')::TIMESTAMP)
        AS created_at,
    try(regexp_replace(event ->> '$.after.updated_at', '[+-]\d\d:\d\d$', '')::TIMESTAMP)
        AS updated_at,
    coalesce(
        customer_id,
        try((event ->> '$.before.customer_id')::DECIMAL(38, 0)::BIGINT),
        try((message_key ->> '$.customer_id')::DECIMAL(38, 0)::BIGINT)
    ) AS row_id,
    *
FROM envelopes
WHERE table_name = 'customers'
