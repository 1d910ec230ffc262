WITH purchases AS (
    SELECT cliente_id, dt_pedido,
           date_trunc('month', min(dt_pedido) OVER (PARTITION BY cliente_id))::DATE AS cohort_month
    FROM pedido
    WHERE status_id BETWEEN 2 AND 5 AND dt_pedido IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT cliente_id) AS cohort_size
    FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, dt_pedido)::INTEGER AS months_since,
       count(DISTINCT cliente_id) AS active_customers, cohort_size,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
           AS retention_pct
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
