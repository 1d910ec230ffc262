-- Shared CTE: the highest stored id of each table whose ids the loader hands out.
highest_ids (tabela, highest) AS (
    SELECT 'tb_cliente', coalesce(max(id_cliente), 0) FROM tb_cliente
    UNION ALL SELECT 'endereco_cliente', coalesce(max(id_endereco), 0) FROM endereco_cliente
    UNION ALL SELECT 'item_pedido', coalesce(max(id_item), 0) FROM item_pedido
    UNION ALL SELECT 'pagamento', coalesce(max(id_pagamento), 0) FROM pagamento
    UNION ALL SELECT 'avaliacao_produto', coalesce(max(id_avaliacao), 0) FROM avaliacao_produto
)
