-- Every transaction row of bronze with its typed fields.
-- uses: envelopes
SELECT
    event ->> '$.after.transaction_id' AS transaction_id,
    try((event ->> '$.after.account_id')::DECIMAL(38, 0)::BIGINT) AS account_id,
    event ->> '$.after.transaction_type' AS transaction_type,
    try((event ->> '$.after.amount')::DECIMAL(18, 2)) AS amount,
    try((event ->> '$.after.related_account_id')::DECIMAL(38, 0)::BIGINT) AS related_account_id,
    event ->> '$.after.transaction_status' AS transaction_status,
    try(regexp_replace(event ->> '$.after.transaction_date', '[+-]\d\d:\d\d$', '')::TIMESTAMP)
        AS transaction_date,
    event ->> '$.before.transaction_id' AS before_id,
    coalesce(transaction_id, before_id, message_key ->> '$.transaction_id') AS row_id,
    *
FROM envelopes
WHERE table_name = 'transactions'
