WITH $feed_records
SELECT DISTINCT pedido_id AS order_id, cupom_id AS coupon_id, NULL::BIGINT AS record_id
       FROM pedido_cupom
UNION ALL
SELECT pedido_id, id_cupom, min(id_registro)
FROM complete AS offer JOIN cupom_desconto ON codigo = (doc ->> 'codigo')
WHERE tabela = 'pedido_cupom'
  AND NOT EXISTS (FROM pedido_cupom WHERE pedido_id = offer.pedido_id AND cupom_id = id_cupom)
GROUP BY ALL
