WITH $sales_facts
SELECT category, product_id, product_name, units_sold, revenue,
       row_number() OVER (PARTITION BY category ORDER BY units_sold DESC, product_id) AS units_rank,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS revenue_rank
FROM product_sales JOIN category_labels USING (categoria_id)
QUALIFY units_rank <= 10
