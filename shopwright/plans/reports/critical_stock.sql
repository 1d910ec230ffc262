SELECT produto_id AS product_id, nome_produto AS product_name, deposito_id AS warehouse_id,
       qtd_disponivel AS available, qtd_reservada AS reserved,
       available::BIGINT - reserved AS net_stock
FROM estoque_produto JOIN produto ON id_produto = produto_id
WHERE net_stock < 10
ORDER BY net_stock, product_id, warehouse_id
