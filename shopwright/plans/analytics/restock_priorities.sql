SELECT product_id, revenue,
       count(deposito_id) AS warehouse_count,
       count(*) FILTER (qtd_disponivel::BIGINT - qtd_reservada < 10) AS critical_warehouses,
       coalesce(sum(qtd_disponivel::BIGINT - qtd_reservada), 0)::BIGINT AS net_stock
FROM ($abc_curve) LEFT JOIN estoque_produto ON produto_id = product_id
WHERE abc_class = 'A'
GROUP BY ALL
HAVING warehouse_count = 0 OR critical_warehouses > 0
