WITH requested AS (
    SELECT id_cliente AS customer_id,
           (SELECT count(*) FROM endereco_cliente WHERE cliente_id = id_cliente) AS addresses,
           (SELECT count(*) FROM pedido WHERE cliente_id = id_cliente) AS blocking_orders,
           (SELECT count(*) FROM avaliacao_produto WHERE cliente_id = id_cliente)
               AS blocking_reviews,
           (SELECT count(*) FROM pedido
               JOIN endereco_cliente AS a ON id_endereco = endereco_entrega_id
            WHERE a.cliente_id = id_cliente) AS blocking_deliveries
    FROM tb_cliente
    WHERE status IN ('I', 'B')
)
SELECT customer_id, blocking_orders + blocking_reviews + blocking_deliveries = 0 AS deleted,
       if(deleted, addresses, 0) AS addresses_deleted,
       blocking_orders, blocking_reviews, blocking_deliveries
FROM requested
