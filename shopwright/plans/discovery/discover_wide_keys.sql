WITH $table_cells, $column_subsets,
unique_sets AS (
    SELECT table_name, members, column_names, len(positions)::INTEGER AS width,
           count(value) AS counted_rows, count(value) = count(*) AS primary_candidate
    FROM (SELECT *, list_select(cells, positions) AS chosen,
                 if(list_count(chosen) = len(positions), chosen, NULL) AS value
          FROM column_subsets JOIN table_rows USING (table_name) WHERE members > 0)
    GROUP BY ALL
    HAVING count(value) > 0 AND count(value) = count(DISTINCT value)
)
SELECT * EXCLUDE (members) FROM unique_sets AS u
WHERE NOT EXISTS (FROM unique_sets WHERE table_name = u.table_name AND members <> u.members
                  AND (members & u.members) = members)
