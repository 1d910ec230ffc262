-- Shared CTEs, recursive: the rows of each legacy table that survive the migration.
kept_customers AS (
    FROM tb_cliente AS c
    WHERE coalesce(status, 'A') IN ('A', 'I', 'B')
      AND NOT EXISTS (FROM tb_cliente WHERE cpf = c.cpf AND id_cliente < c.id_cliente)
      AND id_cliente IN (SELECT min(id_cliente) FROM tb_cliente GROUP BY email)
),
kept_addresses AS (FROM endereco_cliente WHERE cliente_id
    IN (SELECT id_cliente FROM kept_customers)),
lost_categories AS (
    SELECT cat_id FROM categoria WHERE cat_pai NOT IN (SELECT cat_id FROM categoria)
    UNION
    SELECT child.cat_id FROM categoria AS child
           JOIN lost_categories ON cat_pai = lost_categories.cat_id
),
kept_categories AS (FROM categoria ANTI JOIN lost_categories USING (cat_id)),
kept_products AS (
    FROM produto
    WHERE least(preco_custo, preco_venda) >= 0
      AND id_produto IN (SELECT min(id_produto) FROM produto GROUP BY sku)
      AND (categoria_id IS NULL OR categoria_id IN (SELECT cat_id FROM kept_categories))
),
kept_stock AS (
    FROM estoque_produto
    WHERE least(qtd_disponivel, qtd_reservada) >= 0 AND produto_id
        IN (SELECT id_produto FROM kept_products)
),
kept_orders AS (
    FROM pedido AS o
    WHERE status_id BETWEEN 1 AND 6 AND least(valor_frete, valor_desconto, 0) = 0
      AND cliente_id IN (SELECT id_cliente FROM kept_customers)
      AND coalesce(endereco_entrega_id,
                   (SELECT min(id_endereco) FROM endereco_cliente WHERE principal
                       AND cliente_id = o.cliente_id))
          IN (SELECT id_endereco FROM kept_addresses)
),
kept_lines AS (
    FROM item_pedido
    WHERE quantidade >= 1 AND preco_unitario >= 0
      AND pedido_id IN (SELECT id_pedido FROM kept_orders)
      AND produto_id IN (SELECT id_produto FROM kept_products)
),
kept_payments AS (
    FROM pagamento
    WHERE valor >= 0 AND coalesce(parcelas, 1) >= 1 AND forma_id BETWEEN 1 AND 4
      AND pedido_id IN (SELECT id_pedido FROM kept_orders)
),
latest_reviews AS (
    FROM avaliacao_produto
    QUALIFY row_number() OVER (PARTITION BY cliente_id, produto_id
                               ORDER BY dt_avaliacao DESC NULLS LAST, id_avaliacao DESC) = 1
),
kept_reviews AS (
    FROM latest_reviews
    WHERE nota BETWEEN 1 AND 5
      AND cliente_id IN (SELECT id_cliente FROM kept_customers)
      AND produto_id IN (SELECT id_produto FROM kept_products)
),
kept_coupons AS (
    FROM cupom_desconto
    WHERE (percentual BETWEEN 0 AND 100 AND valor_fixo IS NULL
           OR valor_fixo >= 0 AND percentual IS NULL)
      AND id_cupom IN (SELECT min(id_cupom) FROM cupom_desconto GROUP BY codigo)
),
kept_coupon_uses AS (
    SELECT DISTINCT * FROM pedido_cupom
    WHERE pedido_id IN (SELECT id_pedido FROM kept_orders) AND cupom_id
        IN (SELECT id_cupom FROM kept_coupons)
)
