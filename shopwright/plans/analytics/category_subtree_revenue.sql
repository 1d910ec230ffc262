WITH RECURSIVE $sales_facts,
subtrees AS (
    SELECT cat_id AS category_id, cat_id AS member FROM categoria
    UNION
    SELECT category_id, cat_id FROM subtrees JOIN categoria ON cat_pai = member
)
SELECT category_id,
       count(DISTINCT member) AS subtree_size,
       coalesce(sum(amount) FILTER (member = category_id), 0) AS own_revenue,
       coalesce(sum(amount), 0) AS subtree_revenue,
       count(DISTINCT pedido_id) AS subtree_orders
FROM subtrees LEFT JOIN (sold JOIN produto ON id_produto = produto_id) ON categoria_id = member
GROUP BY category_id
