SELECT id_produto AS product_id, preco_venda AS list_price, count(*) AS line_count,
       count(*) FILTER (preco_unitario <> preco_venda) AS drifted_lines,
       count(*) FILTER (preco_unitario < preco_venda) AS cheaper_lines,
       sum(quantidade::DECIMAL(20, 0) * (preco_venda - preco_unitario)) AS revenue_gap
FROM item_pedido JOIN produto ON id_produto = produto_id
GROUP BY ALL
HAVING drifted_lines > 0
