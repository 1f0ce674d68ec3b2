-- uses: dq_not_null, dq_unique, dq_accepted_values, dq_relationships, dq_business_rules
WITH found(check_name, dataset, column_name, weight) AS (
    SELECT 'not_null', dataset, column_name, row_count FROM dq_not_null
    UNION ALL SELECT 'unique', dataset, column_name, 1 FROM dq_unique
    UNION ALL SELECT 'accepted_values', dataset, column_name, 1 FROM dq_accepted_values
    UNION ALL SELECT 'relationships', dataset, column_name, row_count FROM dq_relationships
    UNION ALL SELECT check_name, dataset, column_name, 1 FROM dq_business_rules
)
SELECT
    check_name, dataset, column_name,
    coalesce(sum(weight), 0)::BIGINT AS failures, count(weight) = 0 AS passed
FROM declared_checks LEFT JOIN found USING (check_name, dataset, column_name)
GROUP BY ALL
