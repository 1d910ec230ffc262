WITH $sales_facts
SELECT product_id, product_name, units_sold, revenue
FROM product_sales
ORDER BY revenue DESC, product_id
LIMIT 10
