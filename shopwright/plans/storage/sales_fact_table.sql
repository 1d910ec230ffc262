WITH $sales_facts
SELECT id_item AS item_id, pedido_id AS order_id, date_trunc('month', dt_pedido)::DATE AS month,
       pedido.cliente_id AS customer_id, status_id, uf AS state,
       produto_id AS product_id, nome_produto AS product_name, category, quantidade AS units,
       (quantidade::DECIMAL(20, 0) * preco_unitario)::DECIMAL(38, 2) AS revenue
FROM item_pedido
JOIN pedido ON id_pedido = pedido_id
LEFT JOIN endereco_cliente ON id_endereco = endereco_entrega_id
LEFT JOIN produto ON id_produto = produto_id
LEFT JOIN category_labels USING (categoria_id)
