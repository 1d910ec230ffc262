WITH $feed_records
SELECT id_registro AS record_id, pedido_id AS order_id,
       if(json_exists(doc, 'dt_pedido'), try_cast(doc ->> 'dt_pedido' AS TIMESTAMP), emitido_em)
           AS ordered_at,
       try_cast(if(json_exists(doc, 'valor_frete'), doc ->> 'valor_frete', '0') AS DECIMAL(10, 2))
           AS freight,
       try_cast(if(json_exists(doc, 'valor_desconto'), doc ->> 'valor_desconto', '0') AS DECIMAL(10,
           2))
           AS discount,
       doc ->> 'obs' AS note,
       3 - len(list_intersect(json_keys(doc),
           ['dt_pedido', 'valor_frete', 'valor_desconto']))::INTEGER
           AS defaults_applied
FROM readable
WHERE tabela = 'pedido' AND id_registro NOT
    IN (SELECT id_registro FROM fields WHERE misfit IS NOT NULL)
