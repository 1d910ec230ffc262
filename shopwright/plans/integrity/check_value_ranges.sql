SELECT table_name, column_name, row_id, warehouse_id, value::DECIMAL(12, 2) AS value
FROM (
    SELECT 'estoque_produto', 'qtd_disponivel', produto_id, deposito_id, qtd_disponivel
    FROM estoque_produto WHERE qtd_disponivel < 0
    UNION ALL SELECT 'estoque_produto', 'qtd_reservada', produto_id, deposito_id, qtd_reservada
    FROM estoque_produto WHERE qtd_reservada < 0
    UNION ALL SELECT 'produto', 'preco_custo', id_produto, NULL, preco_custo
    FROM produto WHERE preco_custo < 0
    UNION ALL SELECT 'produto', 'preco_venda', id_produto, NULL, preco_venda
    FROM produto WHERE preco_venda < 0
    UNION ALL SELECT 'pedido', 'valor_frete', id_pedido, NULL, valor_frete
    FROM pedido WHERE valor_frete < 0
    UNION ALL SELECT 'pedido', 'valor_desconto', id_pedido, NULL, valor_desconto
    FROM pedido WHERE valor_desconto < 0
    UNION ALL SELECT 'item_pedido', 'preco_unitario', id_item, NULL, preco_unitario
    FROM item_pedido WHERE preco_unitario < 0
    UNION ALL SELECT 'item_pedido', 'quantidade', id_item, NULL, quantidade
    FROM item_pedido WHERE quantidade <= 0
    UNION ALL SELECT 'pagamento', 'valor', id_pagamento, NULL, valor
    FROM pagamento WHERE valor < 0
    UNION ALL SELECT 'pagamento', 'parcelas', id_pagamento, NULL, parcelas
    FROM pagamento WHERE parcelas <= 0
    UNION ALL SELECT 'avaliacao_produto', 'nota', id_avaliacao, NULL, nota
    FROM avaliacao_produto WHERE nota < 1 OR nota > 5
    UNION ALL SELECT 'cupom_desconto', 'percentual', id_cupom, NULL, percentual
    FROM cupom_desconto WHERE percentual < 0 OR percentual > 100
    UNION ALL SELECT 'cupom_desconto', 'valor_fixo', id_cupom, NULL, valor_fixo
    FROM cupom_desconto WHERE valor_fixo < 0
) AS offences (table_name, column_name, row_id, warehouse_id, value)
