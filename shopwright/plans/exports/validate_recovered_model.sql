WITH $export_versions,
cells AS (
    SELECT table_name, is_later, unnest(names) AS column_name, unnest(cells) AS value
    FROM versions JOIN headers USING (table_name)
),
recovered AS (
    SELECT * REPLACE (if(parent_table IN (SELECT table_name FROM cells), parent_table, NULL)
                      AS parent_table)
    FROM ($extract_catalog)
    JOIN (SELECT table_name, column_name, max(length(value)) AS width,
                 min(try_cast(value AS DECIMAL(38, 2))) AS lowest,
                 max(try_cast(value AS DECIMAL(38, 2))) AS highest
          FROM cells WHERE NOT is_later AND value IS NOT NULL GROUP BY ALL)
        USING (table_name, column_name)
),
tested AS (
    SELECT recovered.*,
           count(*) FILTER (is_later AND value IS NULL) AS nulls,
           count(value) - count(DISTINCT value) AS repeats,
           count(value) FILTER (parent_id IS NULL) AS orphans,
           count(*) FILTER (length(value) > width) AS too_long,
           count(*) FILTER (try_cast(value AS DECIMAL(38, 2)) NOT BETWEEN lowest AND highest)
               AS outside
    FROM recovered
    LEFT JOIN (FROM cells WHERE is_later) USING (table_name, column_name)
    LEFT JOIN (SELECT DISTINCT table_name AS parent, cells[1] AS parent_id
               FROM versions WHERE is_later) ON parent = parent_table AND parent_id = value
    GROUP BY ALL
)
SELECT table_name, kind, column_name AS column_names, parent AS parent_table, low, high, violations
FROM tested, LATERAL (
    VALUES (in_primary_key, 'primary_key', NULL, NULL, NULL, repeats),
           (parent_table IS NOT NULL, 'foreign_key', parent_table, NULL, NULL, orphans),
           (NOT has_nulls, 'not_null', NULL, NULL, NULL, nulls),
           (is_unique, 'unique', NULL, NULL, NULL, repeats),
           (data_type = 'string', 'width', NULL, NULL, width, too_long),
           (regexp_matches(data_type, 'int|decimal') AND NOT in_primary_key
                AND parent_table IS NULL, 'range', NULL, lowest, highest, outside)
) AS rules (applies, kind, parent, low, high, violations)
WHERE applies
