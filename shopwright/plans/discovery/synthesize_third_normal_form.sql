WITH $table_cells, $column_subsets,
distinct_rows AS (SELECT DISTINCT * FROM table_rows),
sizes AS (
    SELECT table_name, members, column_names, count(cells) AS row_count,
           count(DISTINCT list_select(cells, positions)) AS value_count
    FROM column_subsets LEFT JOIN distinct_rows USING (table_name)
    GROUP BY ALL
),
holding AS (
    SELECT table_name, members, column_names, NULL AS dependent, 0 AS added, 0 AS repeats
    FROM sizes WHERE value_count = row_count
    UNION ALL
    SELECT s.table_name, s.members, s.column_names, c.column_name, wider.members - s.members,
           s.row_count - s.value_count
    FROM sizes AS s JOIN table_columns AS c USING (table_name)
    JOIN sizes AS wider
      ON wider.table_name = s.table_name AND wider.members = (s.members | (1 << (c.position - 1)))
    WHERE wider.members <> s.members AND wider.value_count = s.value_count
      AND s.row_count > s.value_count AND 20 * (s.row_count - s.value_count) >= s.row_count
),
minimal AS (
    FROM holding AS h
    WHERE NOT EXISTS (FROM holding WHERE table_name = h.table_name AND added = h.added
                      AND members <> h.members AND (members & h.members) = members)
),
classed AS (
    SELECT *,
           CASE WHEN added = 0 THEN 'key'
                WHEN EXISTS (FROM minimal WHERE table_name = m.table_name AND added = 0
                             AND (members & m.added) <> 0) THEN 'allowed'
                WHEN EXISTS (FROM minimal WHERE table_name = m.table_name AND added = 0
                             AND (members & m.members) = m.members) THEN 'partial'
                ELSE 'transitive' END AS kind
    FROM minimal AS m
)
SELECT table_name, column_names, dependent, repeats::BIGINT AS repeats, kind,
       min(CASE kind WHEN 'partial' THEN 1 WHEN 'transitive' THEN 2 ELSE 3 END)
           OVER (PARTITION BY table_name) AS normal_form
FROM classed
