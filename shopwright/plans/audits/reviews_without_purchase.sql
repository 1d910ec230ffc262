WITH purchases AS (
    SELECT id_item, cliente_id, produto_id, dt_pedido
    FROM item_pedido JOIN pedido ON id_pedido = pedido_id
    WHERE status_id BETWEEN 2 AND 5
)
SELECT id_avaliacao AS review_id, cliente_id AS customer_id, produto_id AS product_id,
       min(dt_pedido) AS first_bought_at,
       CASE WHEN count(id_item) = 0 THEN 'never_bought'
            WHEN bool_and((dt_avaliacao < dt_pedido) IS TRUE) THEN 'before_purchase' END AS problem
FROM avaliacao_produto LEFT JOIN purchases USING (cliente_id, produto_id)
GROUP BY id_avaliacao, cliente_id, produto_id
HAVING problem IS NOT NULL
