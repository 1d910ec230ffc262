WITH $feed_records, $highest_ids
SELECT id_registro AS record_id, tabela AS table_name,
       highest + row_number() OVER (PARTITION BY tabela ORDER BY id_registro) AS new_id
FROM readable JOIN highest_ids USING (tabela)
