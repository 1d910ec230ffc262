SELECT id_endereco AS address_id, cliente_id AS customer_id,
       id_endereco = min(id_endereco) OVER (PARTITION BY cliente_id) AS is_primary,
       is_primary <> coalesce(principal, false) AS changed
FROM endereco_cliente
