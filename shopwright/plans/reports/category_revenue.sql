WITH $sales_facts
SELECT category, count(DISTINCT pedido_id) AS order_count, sum(amount) AS revenue
FROM sold JOIN produto ON id_produto = produto_id JOIN category_labels USING (categoria_id)
GROUP BY category
ORDER BY revenue DESC, category
