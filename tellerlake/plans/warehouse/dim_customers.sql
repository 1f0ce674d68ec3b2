-- uses: customer_versions
SELECT
    md5(customer_id || '-' || coalesce(strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f'), '_null_'))
        AS customer_sk,
    customer_id, first_name, last_name, email, phone, created_at, updated_at,
    valid_from AS effective_from, valid_to AS effective_to, valid_to IS NULL AS is_current
FROM customer_versions
