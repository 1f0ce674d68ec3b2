-- uses: declared_checks, published_cells
SELECT dataset, column_name, row_id, count(*) AS row_count
FROM published_cells JOIN declared_checks USING (dataset, column_name)
WHERE check_name = 'not_null' AND value IS NULL
GROUP BY ALL
