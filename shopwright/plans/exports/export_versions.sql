-- Shared CTEs: the rows of the twice-exported tables as lists of text, and the column names.
versions (table_name, is_later, cells) AS (
    SELECT 'tb_cliente', false, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM tb_cliente
    UNION ALL
    SELECT 'tb_cliente', true, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM tb_cliente_v2
    UNION ALL
    SELECT 'endereco_cliente', false, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM endereco_cliente
    UNION ALL
    SELECT 'endereco_cliente', true, list_value(unpack(COLUMNS(*)::VARCHAR))
    FROM endereco_cliente_v2
    UNION ALL
    SELECT 'pedido', false, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM pedido
    UNION ALL
    SELECT 'pedido', true, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM pedido_v2
    UNION ALL
    SELECT 'item_pedido', false, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM item_pedido
    UNION ALL
    SELECT 'item_pedido', true, list_value(unpack(COLUMNS(*)::VARCHAR)) FROM item_pedido_v2
),
headers AS (
    SELECT table_name, list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns GROUP BY ALL
)
