SELECT id_pedido AS order_id, pedido.cliente_id AS customer_id, endereco_entrega_id AS address_id,
       CASE WHEN endereco_entrega_id IS NULL THEN 'no_address'
            WHEN id_endereco IS NULL THEN 'unknown_address'
            WHEN address.cliente_id <> pedido.cliente_id THEN 'other_owner' END AS problem,
       address.cliente_id AS owner_id
FROM pedido LEFT JOIN endereco_cliente AS address ON id_endereco = endereco_entrega_id
WHERE problem IS NOT NULL
