WITH $feed_records
SELECT id_registro AS record_id, tabela AS table_name, field, value, misfit AS problem
FROM fields
WHERE misfit IS NOT NULL
UNION ALL
SELECT id_registro, tabela, 'dados', NULL, 'unreadable' FROM records WHERE NOT is_readable
