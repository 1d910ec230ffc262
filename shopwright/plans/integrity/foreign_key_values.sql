-- Shared CTEs: every key that is referred to, and every non-null foreign key value with its
-- verdict.
parent_keys (parent_table, value) AS (
    SELECT 'tb_cliente', id_cliente FROM tb_cliente
    UNION ALL SELECT 'endereco_cliente', id_endereco FROM endereco_cliente
    UNION ALL SELECT 'categoria', cat_id FROM categoria
    UNION ALL SELECT 'produto', id_produto FROM produto
    UNION ALL SELECT 'pedido', id_pedido FROM pedido
    UNION ALL SELECT 'cupom_desconto', id_cupom FROM cupom_desconto
    UNION ALL SELECT 'status_pedido', unnest([1, 2, 3, 4, 5, 6])
    UNION ALL SELECT 'forma_pagamento', unnest([1, 2, 3, 4])
),
foreign_keys (table_name, column_name, parent_table, held) AS (
    SELECT 'endereco_cliente', 'cliente_id', 'tb_cliente', list(cliente_id) FROM endereco_cliente
    UNION ALL SELECT 'categoria', 'cat_pai', 'categoria', list(cat_pai) FROM categoria
    UNION ALL SELECT 'produto', 'categoria_id', 'categoria', list(categoria_id) FROM produto
    UNION ALL SELECT 'estoque_produto', 'produto_id', 'produto', list(produto_id)
        FROM estoque_produto
    UNION ALL SELECT 'pedido', 'cliente_id', 'tb_cliente', list(cliente_id) FROM pedido
    UNION ALL SELECT 'pedido', 'endereco_entrega_id', 'endereco_cliente', list(endereco_entrega_id)
        FROM pedido
    UNION ALL SELECT 'pedido', 'status_id', 'status_pedido', list(status_id) FROM pedido
    UNION ALL SELECT 'item_pedido', 'pedido_id', 'pedido', list(pedido_id) FROM item_pedido
    UNION ALL SELECT 'item_pedido', 'produto_id', 'produto', list(produto_id) FROM item_pedido
    UNION ALL SELECT 'pagamento', 'pedido_id', 'pedido', list(pedido_id) FROM pagamento
    UNION ALL SELECT 'pagamento', 'forma_id', 'forma_pagamento', list(forma_id) FROM pagamento
    UNION ALL SELECT 'avaliacao_produto', 'produto_id', 'produto', list(produto_id)
        FROM avaliacao_produto
    UNION ALL SELECT 'avaliacao_produto', 'cliente_id', 'tb_cliente', list(cliente_id)
        FROM avaliacao_produto
    UNION ALL SELECT 'pedido_cupom', 'pedido_id', 'pedido', list(pedido_id) FROM pedido_cupom
    UNION ALL SELECT 'pedido_cupom', 'cupom_id', 'cupom_desconto', list(cupom_id) FROM pedido_cupom
),
foreign_key_values AS (
    SELECT child.*, parent.value IS NULL AS is_orphan
    FROM (SELECT * EXCLUDE (held), unnest(held) AS value FROM foreign_keys) AS child
    LEFT JOIN parent_keys AS parent USING (parent_table, value)
    WHERE child.value IS NOT NULL
)
