SELECT id_pedido AS order_id, count(id_item) AS line_count,
       coalesce(sum(quantidade::DECIMAL(20, 0) * preco_unitario), 0) AS items_total,
       coalesce(valor_frete, 0.00) AS freight, coalesce(valor_desconto, 0.00) AS discount,
       items_total + freight - discount AS amount_due
FROM pedido LEFT JOIN item_pedido ON pedido_id = id_pedido
GROUP BY id_pedido, valor_frete, valor_desconto
