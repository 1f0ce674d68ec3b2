-- uses: customer_events, account_events, transaction_events
WITH converted(table_name, event, has_after, field_name, succeeded) AS (
    SELECT
        table_name, event, has_after,
        unnest(['customer_id', 'created_at', 'updated_at']),
        unnest([customer_id NOTNULL, created_at NOTNULL, updated_at NOTNULL])
    FROM customer_events
    UNION ALL
    SELECT
        table_name, event, has_after,
        unnest(['account_id', 'customer_id', 'balance', 'created_at', 'updated_at']),
        unnest([
            account_id NOTNULL, customer_id NOTNULL, balance NOTNULL, created_at NOTNULL,
            updated_at NOTNULL
        ])
    FROM account_events
    UNION ALL
    SELECT
        table_name, event, has_after,
        unnest(['account_id', 'amount', 'related_account_id', 'transaction_date']),
        unnest([
            account_id NOTNULL, amount NOTNULL, related_account_id NOTNULL,
            transaction_date NOTNULL
        ])
    FROM transaction_events
)
SELECT
    table_name, field_name,
    count(*) FILTER (succeeded) AS converted_rows,
    count(*) FILTER (has_after AND text IS NULL) AS null_rows,
    count(text) FILTER (NOT succeeded) AS failed_rows
FROM (
    SELECT 'customers', unnest(['customer_id', 'created_at', 'updated_at'])
    UNION ALL
    SELECT 'accounts', unnest(['account_id', 'customer_id', 'balance', 'created_at', 'updated_at'])
    UNION ALL
    SELECT
        'transactions', unnest(['account_id', 'amount', 'related_account_id', 'transaction_date'])
) AS typed_fields(table_name, field_name)
LEFT JOIN (SELECT *, event ->> ('$.after.' || field_name) AS text FROM converted)
    USING (table_name, field_name)
GROUP BY ALL
