-- Shared CTEs: the columns of the eleven legacy tables, all their values as text, and their counts.
table_rows (table_name, cells) AS (
    SELECT 'tb_cliente', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM tb_cliente
    UNION ALL SELECT 'endereco_cliente', list_value(unpack(COLUMNS(*)::VARCHAR))
        FROM endereco_cliente
    UNION ALL SELECT 'categoria', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM categoria
    UNION ALL SELECT 'produto', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM produto
    UNION ALL SELECT 'estoque_produto', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM estoque_produto
    UNION ALL SELECT 'pedido', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM pedido
    UNION ALL SELECT 'item_pedido', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM item_pedido
    UNION ALL SELECT 'pagamento', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM pagamento
    UNION ALL SELECT 'avaliacao_produto', list_value(unpack(COLUMNS(*)::VARCHAR))
        FROM avaliacao_produto
    UNION ALL SELECT 'cupom_desconto', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM cupom_desconto
    UNION ALL SELECT 'pedido_cupom', list_value(unpack(COLUMNS(*)::VARCHAR)) FROM pedido_cupom
),
table_columns AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS position,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
                              AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('tb_cliente', 'endereco_cliente', 'categoria', 'produto',
        'estoque_produto',
                         'pedido', 'item_pedido', 'pagamento', 'avaliacao_produto',
                             'cupom_desconto',
                         'pedido_cupom')
),
value_counts AS (
    SELECT table_name, column_name, data_type, cells[position] AS value, count(*) AS n
    FROM table_rows JOIN table_columns USING (table_name)
    GROUP BY ALL
),
column_counts AS (
    SELECT table_name, column_name, position, data_type,
           coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS filled,
           count(value) AS distinct_count
    FROM table_columns LEFT JOIN value_counts USING (table_name, column_name, data_type)
    GROUP BY ALL
)
