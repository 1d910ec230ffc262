WITH $feed_records,
occurrences (table_name, order_id, coupon_id, is_stored) AS (
    SELECT 'pedido', id_pedido, NULL::BIGINT, true FROM pedido
    UNION ALL SELECT 'pedido_cupom', pedido_id, cupom_id, true FROM pedido_cupom
    UNION ALL SELECT tabela, pedido_id, NULL, false FROM readable WHERE tabela = 'pedido'
    UNION ALL
    SELECT tabela, pedido_id,
           (SELECT min(id_cupom) FROM cupom_desconto WHERE codigo = (doc ->> 'codigo')), false
    FROM readable WHERE tabela = 'pedido_cupom'
)
SELECT table_name, order_id, coupon_id,
       CASE WHEN order_id IS NULL
           OR (table_name = 'pedido_cupom' AND coupon_id IS NULL) THEN 'incomplete'
            WHEN count(*) > 1 THEN 'repeated' END AS problem,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS feed_rows
FROM occurrences
GROUP BY table_name, order_id, coupon_id
HAVING problem IS NOT NULL
