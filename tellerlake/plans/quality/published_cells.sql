-- Every value of every checked dataset, as text.
-- uses: published_rows
FROM (SELECT COLUMNS(*)::VARCHAR FROM published_rows)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (dataset, row_id)))
