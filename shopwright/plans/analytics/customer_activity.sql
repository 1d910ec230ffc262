WITH activity AS (
    SELECT id_cliente AS customer_id, status,
           (SELECT count(*) FROM pedido WHERE cliente_id = id_cliente) AS order_count,
           (SELECT coalesce(sum(quantidade::DECIMAL(20, 0) * preco_unitario), 0)
            FROM pedido JOIN item_pedido ON pedido_id = id_pedido
            WHERE cliente_id = id_cliente AND status_id BETWEEN 2 AND 5) AS paid_revenue,
           (SELECT max(dt_pedido) FROM pedido WHERE cliente_id = id_cliente) AS last_order_at,
           (SELECT max(dt_pedido) FROM pedido) AS today
    FROM tb_cliente
)
SELECT customer_id, order_count, paid_revenue, last_order_at,
       (epoch_us(today) - epoch_us(last_order_at::DATE)) // 1000000 AS idle_seconds,
       (status = 'A' AND last_order_at < today - INTERVAL 6 MONTH) IS TRUE AS at_risk
FROM activity
