WITH $sales_facts,
shares AS (
    SELECT *, (100 * sum(revenue) OVER (ORDER BY revenue DESC))::HUGEINT AS part,
              nullif((100 * sum(revenue) OVER ())::HUGEINT, 0) AS whole
    FROM product_sales
)
SELECT product_id, product_name, revenue,
       sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) * 0.01
           AS cumulative_pct,
       CASE WHEN 100 * part * sign(whole) <= 80 * abs(whole) THEN 'A'
            WHEN 100 * part * sign(whole) <= 95 * abs(whole) THEN 'B'
            ELSE 'C' END AS abc_class
FROM shares
ORDER BY revenue DESC, product_id
