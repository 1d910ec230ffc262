SELECT window_start, count(*) AS order_count, count(*) FILTER (status_id = 6) AS cancelled_count,
       ((20000 * cancelled_count + order_count) // (2 * order_count) * 0.01)::DECIMAL(5, 2)
           AS cancellation_pct
FROM (SELECT status_id, dt_pedido::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM pedido)
WHERE status_id BETWEEN 1 AND 6 AND window_start IS NOT NULL
GROUP BY window_start
