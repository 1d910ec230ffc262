WITH $table_cells
SELECT table_name, column_name, value, n AS row_count
FROM value_counts
WHERE data_type IN ('string', 'smallint', 'int', 'bigint')
QUALIFY count(value) OVER (PARTITION BY table_name, column_name) BETWEEN 1 AND 12
