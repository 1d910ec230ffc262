WITH $table_cells,
single_keys AS (SELECT * FROM column_counts WHERE position = 1 AND distinct_count = row_count),
key_widths AS (
    SELECT table_name, min(width) AS width
    FROM (SELECT table_name, 1 AS width FROM single_keys
          UNION ALL
          SELECT table_name, 2 FROM table_rows GROUP BY table_name
          HAVING count(*) = count(DISTINCT cells[1:2]) FILTER (cells[1] || cells[2] IS NOT NULL))
    GROUP BY table_name
),
parents AS (
    SELECT child.table_name, child.column_name, parent.table_name AS parent_table
    FROM (FROM value_counts JOIN column_counts USING (table_name, column_name, data_type)
          ANTI JOIN single_keys USING (table_name, column_name)) AS child
    JOIN (FROM value_counts SEMI JOIN single_keys USING (table_name, column_name))
        AS parent USING (value)
    WHERE child.data_type = 'bigint'
      AND split_part(child.column_name, '_', 1)
          IN list_append(string_split(parent.column_name, '_'), parent.table_name)
    GROUP BY child.table_name, child.column_name, parent.table_name, child.filled
    HAVING 10 * sum(child.n) >= 9 * child.filled
    QUALIFY row_number() OVER (PARTITION BY child.table_name, child.column_name
                               ORDER BY sum(child.n) DESC, parent.table_name) = 1
)
SELECT table_name, column_name, position, data_type,
       filled < row_count AS has_nulls, filled = distinct_count AS is_unique,
       (position <= width) IS TRUE AS in_primary_key, parent_table
FROM column_counts LEFT JOIN key_widths USING (table_name)
    LEFT JOIN parents USING (table_name, column_name)
