-- Shared CTE: every set of a table's columns, as a bit mask and as lists of positions and names.
column_subsets AS (
    SELECT table_name, members,
           [p FOR p IN range(1, len(names) + 1) IF (members >> (p - 1)) & 1 = 1] AS positions,
           coalesce(array_to_string(list_select(names, positions), ','), '') AS column_names
    FROM (SELECT table_name, list(column_name ORDER BY position) AS names,
                 unnest(range(1 << count(*))) AS members
          FROM table_columns GROUP BY table_name)
)
