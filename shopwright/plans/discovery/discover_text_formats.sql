WITH $table_cells,
masks AS (
    SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
           regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[\pL\pM]+', 'A', 'g') AS mask
    FROM value_counts WHERE data_type = 'string' AND value IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, 100 * (sum(row_count) OVER (own ORDER BY row_count DESC, mask) - row_count)
              < 95 * sum(row_count) OVER own AS needed
    FROM masks WINDOW own AS (PARTITION BY table_name, column_name)
),
judged AS (
    SELECT *, count_if(needed) OVER (PARTITION BY table_name, column_name) > 8 AS is_free
    FROM ranked
)
SELECT table_name, column_name, if(is_free, NULL, mask) AS mask,
       CASE WHEN is_free THEN 'free' WHEN needed THEN 'format' ELSE 'deviating' END AS kind,
       sum(row_count)::BIGINT AS row_count
FROM judged
GROUP BY 1, 2, 3, 4
