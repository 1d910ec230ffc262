SELECT date_trunc('month', dt_pedido)::DATE AS month,
       count(*) AS order_count,
       count_if(status_id = 6)::BIGINT AS cancelled_count,
       ((20000 * cancelled_count + order_count) // (2 * order_count) * 0.01)::DECIMAL(5, 2)
           AS cancellation_pct
FROM pedido
WHERE status_id BETWEEN 1 AND 6
GROUP BY month
ORDER BY month NULLS LAST
