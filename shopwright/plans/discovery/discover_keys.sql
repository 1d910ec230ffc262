WITH $table_cells,
repeating AS (SELECT * FROM column_counts WHERE filled > distinct_count)
SELECT table_name, column_name AS column_names, 1 AS width, filled AS counted_rows,
       filled = row_count AS primary_candidate
FROM column_counts
WHERE filled > 0 AND filled = distinct_count
UNION ALL
SELECT table_name, a.column_name || ',' || b.column_name, 2, count(*), count(*) = a.row_count
FROM repeating AS a JOIN repeating AS b USING (table_name) JOIN table_rows USING (table_name)
WHERE a.position < b.position AND cells[a.position] IS NOT NULL AND cells[b.position] IS NOT NULL
GROUP BY table_name, a.column_name, b.column_name, a.row_count
HAVING count(*) = count(DISTINCT (cells[a.position], cells[b.position]))
