WITH RECURSIVE $table_cells,
layouts AS (
    SELECT table_name, any_value(row_count) AS size, list(column_name ORDER BY position) AS names,
           list(data_type = 'boolean' OR data_type IN ('string', 'smallint', 'int', 'bigint')
                AND distinct_count <= 12 ORDER BY position) AS coded
    FROM column_counts GROUP BY table_name
),
patterns AS (
    SELECT row_number() OVER () AS pattern, *
    FROM (SELECT table_name, count(*) AS n,
                 [if(coded[p] OR cells[p] IS NULL, cells[p], '') FOR p IN range(1, len(cells) + 1)]
                     AS states
          FROM table_rows JOIN layouts USING (table_name) GROUP BY table_name, states)
),
met AS (
    SELECT table_name, pattern, n, position,
           unnest(CASE WHEN states[position] IS NULL THEN [column_name || ' is null']
                       WHEN coded[position] THEN [column_name || ' is not null',
                                                  column_name || ' = ' || states[position]]
                       ELSE [column_name || ' is not null'] END) AS condition
    FROM patterns JOIN layouts USING (table_name) JOIN table_columns USING (table_name)
),
-- A condition that all rows meet adds nothing to a premise and is expected as a conclusion.
conditions AS (
    SELECT table_name, position, condition, size, size - sum(n) AS failing
    FROM met JOIN layouts USING (table_name)
    GROUP BY table_name, position, condition, size HAVING sum(n) < size
),
telling AS (FROM met SEMI JOIN conditions USING (table_name, condition)),
matches (table_name, pattern, n, positions, premise) AS (
    SELECT table_name, pattern, n, [position], [condition] FROM telling
    UNION ALL
    SELECT m.table_name, pattern, m.n, positions || [position], premise || [condition]
    FROM matches AS m JOIN telling USING (pattern) WHERE position > positions[-1]
),
premises AS (SELECT table_name, positions, premise, sum(n) AS matching FROM matches GROUP BY ALL),
qualifying AS (
    SELECT table_name, premise, condition, matching, matching - kept AS violations
    FROM (SELECT m.table_name, premise, condition, sum(m.n) AS kept
          FROM matches AS m JOIN telling USING (pattern) GROUP BY ALL)
    JOIN premises USING (table_name, premise) JOIN conditions USING (table_name, condition)
    WHERE NOT list_contains(positions, position) AND 100 * matching >= size
      AND matching * failing >= 10 * size AND 2 * (matching - kept) * size < matching * failing
      AND 20 * (matching - kept) <= matching
)
SELECT table_name, array_to_string(premise, ' and ') AS premise, condition AS conclusion,
       matching::BIGINT AS matching_rows, violations::BIGINT AS violations
FROM qualifying AS q
WHERE NOT EXISTS (FROM qualifying AS part
                  WHERE part.table_name = q.table_name AND part.condition = q.condition
                    AND len(part.premise) < len(q.premise) AND list_has_all(q.premise, part.premise))
