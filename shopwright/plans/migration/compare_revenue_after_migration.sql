WITH RECURSIVE $surviving_rows,
migrated AS (
    SELECT date_trunc('month', coalesce(dt_pedido, '2025-11-01'))::DATE AS month,
           count(DISTINCT id_pedido) AS orders,
               sum(quantidade::DECIMAL(20, 0) * preco_unitario) AS revenue
    FROM kept_orders JOIN kept_lines ON pedido_id = id_pedido
    WHERE status_id BETWEEN 2 AND 5
    GROUP BY ALL
)
SELECT coalesce(legacy.month, migrated.month) AS month,
       coalesce(order_count, 0) AS legacy_orders, coalesce(gross_revenue, 0) AS legacy_revenue,
       coalesce(orders, 0) AS migrated_orders, coalesce(revenue, 0) AS migrated_revenue,
       migrated_revenue - legacy_revenue AS revenue_change
FROM ($monthly_revenue) AS legacy
    FULL JOIN migrated ON legacy.month IS NOT DISTINCT FROM migrated.month
