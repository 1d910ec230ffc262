SELECT id_cupom AS coupon_id, codigo AS code,
       CASE WHEN percentual + valor_fixo IS NOT NULL THEN 'both'
            WHEN coalesce(percentual, valor_fixo) IS NULL THEN 'neither' END AS problem,
       (SELECT count(*) FROM pedido_cupom WHERE cupom_id = id_cupom) AS use_count
FROM cupom_desconto
WHERE problem IS NOT NULL
