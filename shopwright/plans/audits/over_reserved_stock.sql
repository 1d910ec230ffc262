SELECT produto_id AS product_id, nome_produto AS product_name, deposito_id AS warehouse_id,
       qtd_disponivel AS available, qtd_reservada AS reserved,
       reserved::BIGINT - available AS shortfall
FROM estoque_produto JOIN produto ON id_produto = produto_id
WHERE reserved > available
