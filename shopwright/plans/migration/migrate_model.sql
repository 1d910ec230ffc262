WITH RECURSIVE $surviving_rows,
counts (table_name, input_rows, written) AS (
    VALUES ('tb_cliente', (SELECT count(*) FROM tb_cliente), (SELECT count(*) FROM kept_customers)),
           ('endereco_cliente', (SELECT count(*) FROM endereco_cliente),
               (SELECT count(*) FROM kept_addresses)),
           ('categoria', (SELECT count(*) FROM categoria), (SELECT count(*) FROM kept_categories)),
           ('produto', (SELECT count(*) FROM produto), (SELECT count(*) FROM kept_products)),
           ('estoque_produto', (SELECT count(*) FROM estoque_produto),
               (SELECT count(*) FROM kept_stock)),
           ('pedido', (SELECT count(*) FROM pedido), (SELECT count(*) FROM kept_orders)),
           ('item_pedido', (SELECT count(*) FROM item_pedido), (SELECT count(*) FROM kept_lines)),
           ('pagamento', (SELECT count(*) FROM pagamento), (SELECT count(*) FROM kept_payments)),
           ('avaliacao_produto', (SELECT count(*) FROM avaliacao_produto),
               (SELECT count(*) FROM kept_reviews)),
           ('cupom_desconto', (SELECT count(*) FROM cupom_desconto),
               (SELECT count(*) FROM kept_coupons)),
           ('pedido_cupom', (SELECT count(*) FROM pedido_cupom),
               (SELECT count(*) FROM kept_coupon_uses))
),
distinct_counts (table_name, n) AS (
    SELECT 'avaliacao_produto', count(*) FROM latest_reviews
    UNION ALL
    SELECT 'pedido_cupom', count(DISTINCT (pedido_id, cupom_id)) FROM pedido_cupom
)
SELECT table_name, input_rows, written,
       input_rows - coalesce(n, input_rows) AS deduplicated,
       coalesce(n, input_rows) - written AS rejected
FROM counts LEFT JOIN distinct_counts USING (table_name)
