-- uses: declared_checks, published_cells
SELECT child.dataset, child.column_name, child.value AS bad_value, count(*) AS row_count
FROM (FROM published_cells JOIN declared_checks USING (dataset, column_name)) child
ANTI JOIN published_cells parent
    ON parent.dataset = argument
    AND parent.column_name = child.column_name
    AND parent.value = child.value
WHERE check_name = 'relationships' AND child.value IS NOT NULL
GROUP BY ALL
