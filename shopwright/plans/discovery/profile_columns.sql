WITH $table_cells,
typed AS (
    SELECT table_name, column_name,
           CASE WHEN data_type LIKE '%int' OR data_type LIKE 'decimal%'
                THEN value::DECIMAL(38, 2) END AS number,
           CASE WHEN data_type IN ('date', 'timestamp_ntz') THEN value::TIMESTAMP END AS moment,
           CASE WHEN data_type = 'string' THEN value END AS text
    FROM value_counts
)
SELECT table_name, column_name, data_type, row_count, row_count - filled AS null_count,
       distinct_count,
       min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time,
       min(text) AS min_text, max(text) AS max_text, max(length(text))::INTEGER AS max_length
FROM column_counts LEFT JOIN typed USING (table_name, column_name)
GROUP BY ALL
