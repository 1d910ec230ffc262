SELECT *, ((20000 * affected + examined) // nullif(2 * examined, 0) * 0.01)::DECIMAL(5, 2)
       AS affected_pct
FROM (
    SELECT 'order_before_signup', count(dt_pedido - dt_cadastro),
           count(*) FILTER (dt_pedido < dt_cadastro)
    FROM pedido JOIN tb_cliente ON id_cliente = cliente_id
    UNION ALL
    SELECT 'sale_before_listing', count(dt_pedido - dt_cadastro),
           count(*) FILTER (dt_pedido < dt_cadastro)
    FROM item_pedido JOIN pedido ON id_pedido = pedido_id JOIN produto ON id_produto = produto_id
    UNION ALL
    SELECT 'review_before_signup', count(dt_avaliacao - dt_cadastro),
           count(*) FILTER (dt_avaliacao < dt_cadastro)
    FROM avaliacao_produto JOIN tb_cliente ON id_cliente = cliente_id
    UNION ALL
    SELECT 'review_before_listing', count(dt_avaliacao - dt_cadastro),
           count(*) FILTER (dt_avaliacao < dt_cadastro)
    FROM avaliacao_produto JOIN produto ON id_produto = produto_id
) AS findings (finding, examined, affected)
