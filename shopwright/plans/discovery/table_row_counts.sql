WITH $table_cells
SELECT table_name, row_count, count(*)::INTEGER AS column_count FROM column_counts GROUP BY ALL
