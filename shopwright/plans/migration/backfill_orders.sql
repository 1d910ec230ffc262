WITH primaries AS (
    SELECT cliente_id, min(id_endereco) AS primary_id FROM endereco_cliente
           WHERE principal GROUP BY ALL
)
SELECT id_pedido AS order_id, coalesce(endereco_entrega_id, primary_id) AS address_id,
       CASE WHEN endereco_entrega_id IS NOT NULL THEN 'stored'
            WHEN primary_id IS NOT NULL THEN 'primary'
            ELSE 'none' END AS address_source,
       coalesce(dt_pedido, '2025-11-01') AS ordered_at,
       coalesce(valor_frete, 0.00) AS freight, coalesce(valor_desconto, 0.00) AS discount,
       (address_source = 'primary')::INTEGER + (dt_pedido IS NULL)::INTEGER
           + (valor_frete IS NULL)::INTEGER + (valor_desconto IS NULL)::INTEGER AS filled_count
FROM pedido LEFT JOIN primaries USING (cliente_id)
