WITH suppliers AS (
    SELECT fornecedor_id AS supplier_id,
           count(DISTINCT produto_id) AS product_count, count(DISTINCT pedido_id) AS order_count,
           sum(quantidade * (100 * preco_unitario)::HUGEINT) AS earned,
           sum(quantidade * (100 * preco_custo)::HUGEINT) AS spent
    FROM item_pedido JOIN produto ON id_produto = produto_id JOIN pedido ON id_pedido = pedido_id
    WHERE status_id BETWEEN 2 AND 5
    GROUP BY ALL
)
SELECT supplier_id, product_count, order_count,
       earned * 0.01 AS revenue, spent * 0.01 AS cost, (earned - spent) * 0.01 AS margin,
       sign(earned - spent) * sign(earned)
           * ((20000 * abs(earned - spent) + abs(earned)) // nullif(2 * abs(earned), 0)) * 0.01
           AS margin_pct
FROM suppliers
