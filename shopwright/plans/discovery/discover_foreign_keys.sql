WITH $table_cells,
ids AS (
    SELECT * FROM value_counts JOIN column_counts USING (table_name, column_name, data_type)
    WHERE data_type = 'bigint'
),
contained AS (
    SELECT child.table_name AS child_table, child.column_name AS child_column,
           parent.table_name AS parent_table, parent.column_name AS parent_column,
           child.distinct_count AS distinct_values, count(*) AS matched_values
    FROM ids AS child JOIN ids AS parent USING (value)
    WHERE parent.distinct_count = parent.row_count
      AND (child.table_name, child.column_name) <> (parent.table_name, parent.column_name)
    GROUP BY ALL
    HAVING 10 * matched_values >= 9 * distinct_values
)
SELECT *,
       split_part(child_column, '_', 1) <> 'id'
           AND split_part(child_column, '_', 1)
               IN list_append(string_split(parent_column, '_'), parent_table)
           AS name_match,
       row_number() OVER (PARTITION BY child_table, child_column
                          ORDER BY matched_values DESC, name_match DESC, parent_table,
                              parent_column)::INTEGER
           AS candidate_rank
FROM contained
