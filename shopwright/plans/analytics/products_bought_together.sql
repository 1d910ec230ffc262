WITH $sales_facts,
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY produto_id) AS orders
    FROM (SELECT DISTINCT pedido_id, produto_id FROM sold)
)
SELECT a.produto_id AS product_a, b.produto_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT pedido_id) FROM sold) / (a.orders * b.orders)
           AS lift
FROM baskets AS a JOIN baskets AS b ON a.pedido_id = b.pedido_id AND a.produto_id < b.produto_id
GROUP BY a.produto_id, b.produto_id, a.orders, b.orders
HAVING count(*) >= 3
