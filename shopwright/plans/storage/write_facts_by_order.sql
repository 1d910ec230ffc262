SELECT order_id,
       order_id IN (SELECT id_pedido FROM pedido) AS has_order,
       (SELECT count(*) FROM item_pedido WHERE pedido_id = order_id) AS line_count,
       (SELECT count(*) FROM pagamento WHERE pedido_id = order_id) AS payment_count
FROM (SELECT id_pedido AS order_id FROM pedido
      UNION SELECT pedido_id FROM item_pedido
      UNION SELECT pedido_id FROM pagamento)
