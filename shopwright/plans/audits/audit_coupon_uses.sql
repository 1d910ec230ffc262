SELECT id_pedido AS order_id, count(*) AS coupon_count,
       count(*) FILTER (dt_validade < dt_pedido::DATE) AS expired_count,
       valor_desconto AS discount, coalesce(valor_desconto, 0) <= 0 AS no_discount
FROM pedido_cupom JOIN pedido ON id_pedido = pedido_id JOIN cupom_desconto ON id_cupom = cupom_id
GROUP BY id_pedido, valor_desconto
HAVING coupon_count > 1 OR expired_count > 0 OR no_discount
