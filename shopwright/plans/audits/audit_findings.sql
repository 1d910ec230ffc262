SELECT *, ((20000 * affected + examined) // nullif(2 * examined, 0) * 0.01)::DECIMAL(5, 2)
       AS affected_pct
FROM (
    SELECT 'price_snapshot', count(*), count(*) FILTER (preco_unitario <> preco_venda)
    FROM item_pedido JOIN produto ON id_produto = produto_id
    UNION ALL
    SELECT 'several_coupons', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(DISTINCT cupom_id) AS n FROM pedido_cupom GROUP BY pedido_id)
    UNION ALL
    SELECT 'repeat_reviews', count(*), count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM avaliacao_produto GROUP BY cliente_id, produto_id)
    UNION ALL
    SELECT 'coded_status', count(*),
           count(*) FILTER (status IS NULL OR status NOT IN ('A', 'I', 'B'))
    FROM tb_cliente
    UNION ALL
    SELECT 'undated_payments', count(*), count(*) FILTER (dt_pagamento IS NULL) FROM pagamento
    UNION ALL
    SELECT 'over_reserved', count(*), count(*) FILTER (qtd_reservada > qtd_disponivel)
    FROM estoque_produto
) AS findings (finding, examined, affected)
