-- uses: declared_checks, published_cells
SELECT dataset, column_name, value AS bad_value, count(*) AS row_count
FROM published_cells JOIN declared_checks USING (dataset, column_name)
WHERE check_name = 'unique' AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
