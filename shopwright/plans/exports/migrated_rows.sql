-- Shared query: the migrated rows with those of their values that a later export can affect.
WITH RECURSIVE $surviving_rows
SELECT 'tb_cliente' AS table_name, id_cliente AS row_id, NULL::BIGINT AS second_id,
       json_array(nome, email, cpf, telefone, coalesce(dt_cadastro, '2025-11-01'),
                  coalesce(status, 'A')) AS content
FROM kept_customers
UNION ALL
SELECT 'endereco_cliente', id_endereco, NULL,
       json_array(cliente_id, logradouro, numero, complemento, bairro, cidade, uf, cep,
                  principal IS TRUE)
FROM kept_addresses
UNION ALL
SELECT 'pedido', id_pedido, NULL,
       json_array(cliente_id, coalesce(endereco_entrega_id, primary_id), status_id, obs,
                  coalesce(dt_pedido, '2025-11-01'), coalesce(valor_frete, 0),
                  coalesce(valor_desconto, 0))
FROM kept_orders
LEFT JOIN (SELECT cliente_id, min(id_endereco) AS primary_id
           FROM endereco_cliente WHERE principal GROUP BY ALL) USING (cliente_id)
UNION ALL
SELECT 'item_pedido', id_item, NULL, json_array(pedido_id, produto_id, quantidade, preco_unitario)
FROM kept_lines
UNION ALL
SELECT 'pagamento', id_pagamento, NULL, json_array(coalesce(dt_pagamento, dt_pedido, '2025-11-01'))
FROM kept_payments JOIN pedido ON id_pedido = pedido_id
UNION ALL
SELECT 'avaliacao_produto', id_avaliacao, NULL, json_array() FROM kept_reviews
UNION ALL
SELECT 'pedido_cupom', pedido_id, cupom_id, json_array() FROM kept_coupon_uses
