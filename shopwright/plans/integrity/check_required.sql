WITH $feed_records
SELECT id_registro AS record_id, tabela AS table_name, field,
       CASE WHEN given THEN 'explicit_null' ELSE 'absent' END AS problem
FROM fields
WHERE required AND value IS NULL
UNION ALL
SELECT id_registro, tabela, 'pedido_id', 'explicit_null'
FROM readable
WHERE pedido_id IS NULL AND tabela IN ('pedido', 'item_pedido', 'pagamento', 'pedido_cupom')
