WITH months AS (
    SELECT date_trunc('month', dt_pedido)::DATE AS month,
           count(DISTINCT id_pedido) AS order_count,
           sum(quantidade * (preco_unitario * 100)::HUGEINT) AS cents
    FROM pedido JOIN item_pedido ON pedido_id = id_pedido
    WHERE status_id BETWEEN 2 AND 5
    GROUP BY ALL
)
SELECT month, order_count, cents * 0.01 AS gross_revenue,
       sign(cents) * ((2 * abs(cents) + order_count) // (2 * order_count)) * 0.01 AS avg_ticket
FROM months
ORDER BY month NULLS LAST
