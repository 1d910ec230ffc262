SELECT id_cliente AS customer_id, nome AS name, email,
       max(dt_pedido) AS last_order_at,
       (today::DATE - last_order_at::DATE)::INTEGER AS days_inactive
FROM tb_cliente
JOIN (SELECT *, max(dt_pedido) OVER () AS today FROM pedido) ON cliente_id = id_cliente
WHERE status = 'A'
GROUP BY id_cliente, nome, email, today
HAVING last_order_at < today - INTERVAL 6 MONTH
ORDER BY days_inactive DESC, customer_id
LIMIT 20
