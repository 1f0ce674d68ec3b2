-- uses: customer_events
WITH
logged AS (
    SELECT DISTINCT ON (customer_id, source_lsn) *
    FROM customer_events
    WHERE customer_id IS NOT NULL AND source_lsn IS NOT NULL AND cdc_operation IS DISTINCT FROM 'd'
    ORDER BY kafka_partition, kafka_offset
),
fields AS (
    SELECT
        customer_id, source_lsn, committed_at,
        unnest(['first_name', 'last_name', 'email', 'phone']) AS column_name,
        unnest([first_name, last_name, email, phone]) AS new_value
    FROM logged
)
SELECT
    customer_id, source_lsn, column_name, lag(new_value) OVER log AS old_value, new_value,
    committed_at AS changed_at
FROM fields
WINDOW log AS (PARTITION BY customer_id, column_name ORDER BY source_lsn)
QUALIFY row_number() OVER log > 1 AND old_value IS DISTINCT FROM new_value
