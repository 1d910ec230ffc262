-- Shared CTEs: lines of orders that weren't cancelled, their sums per product, and category labels.
sold AS (
    SELECT *, quantidade::DECIMAL(20, 0) * preco_unitario AS amount
    FROM item_pedido
    WHERE pedido_id IN (SELECT id_pedido FROM pedido WHERE status_id BETWEEN 1 AND 5)
),
product_sales AS (
    SELECT id_produto AS product_id, nome_produto AS product_name, categoria_id,
           sum(quantidade)::BIGINT AS units_sold, sum(amount) AS revenue
    FROM sold JOIN produto ON id_produto = produto_id
    GROUP BY ALL
),
category_labels AS (
    SELECT cat_id AS categoria_id,
           coalesce((SELECT cat_nome FROM categoria WHERE cat_id = own.cat_pai), cat_nome)
               AS category
    FROM categoria AS own
)
