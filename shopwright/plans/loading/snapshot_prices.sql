WITH $feed_records
SELECT id_registro AS record_id, pedido_id AS order_id, id_produto AS product_id,
       CASE WHEN value IS NULL THEN preco_venda
           WHEN misfit IS NULL THEN value::DECIMAL(10, 2) END AS unit_price,
       CASE WHEN value IS NOT NULL THEN if(misfit IS NULL, 'given', 'invalid')
            ELSE if(id_produto IS NULL, 'none', 'list') END AS price_source
FROM readable JOIN fields USING (id_registro) LEFT JOIN produto ON sku = (doc ->> 'sku')
WHERE field = 'preco_unitario'
