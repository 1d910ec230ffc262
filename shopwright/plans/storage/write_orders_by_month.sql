SELECT date_trunc('month', dt_pedido)::DATE AS month,
       count(*) AS order_count, count(DISTINCT cliente_id) AS customer_count,
       min(dt_pedido) AS first_order_at, max(dt_pedido) AS last_order_at,
       coalesce(sum(valor_frete), 0) AS freight_total
FROM pedido
GROUP BY ALL
