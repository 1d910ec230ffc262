WITH $foreign_key_values
SELECT table_name, column_name, value AS missing_value, count(*) AS row_count
FROM foreign_key_values
WHERE is_orphan
GROUP BY ALL
