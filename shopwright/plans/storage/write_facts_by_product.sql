SELECT produto_id AS product_id,
       coalesce(line_count, 0) AS line_count, coalesce(units, 0)::BIGINT AS units,
       coalesce(review_count, 0) AS review_count, coalesce(rating_sum, 0)::BIGINT AS rating_sum,
       coalesce(warehouse_count, 0) AS warehouse_count, coalesce(net_stock, 0)::BIGINT AS net_stock
FROM (SELECT produto_id, count(*) AS line_count, sum(quantidade) AS units
      FROM item_pedido GROUP BY ALL)
FULL JOIN (SELECT produto_id, count(*) AS review_count, sum(nota) AS rating_sum
           FROM avaliacao_produto GROUP BY ALL) USING (produto_id)
FULL JOIN (SELECT produto_id, count(*) AS warehouse_count,
                  sum(qtd_disponivel) - sum(qtd_reservada) AS net_stock
           FROM estoque_produto GROUP BY ALL) USING (produto_id)
