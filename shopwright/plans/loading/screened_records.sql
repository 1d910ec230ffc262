-- Shared CTEs: the sound records, the records of batches without a faulty one, and their new coupon
-- uses.
customer_records AS (
    SELECT id_registro, lote_id, doc ->> 'email' AS email, doc ->> 'cpf' AS cpf
    FROM readable WHERE tabela = 'tb_cliente'
),
order_records AS (SELECT id_registro, lote_id, pedido_id FROM readable WHERE tabela = 'pedido'),
conflicting AS (
    SELECT id_registro FROM resolved_labels AS l JOIN readable AS r USING (id_registro)
    WHERE resolved_id IS NULL
      AND NOT (field = 'email' AND EXISTS (FROM customer_records WHERE lote_id = r.lote_id
          AND email = l.label))
    UNION
    SELECT id_registro FROM readable AS r
    WHERE tabela IN ('item_pedido', 'pagamento', 'pedido_cupom')
      AND NOT EXISTS (FROM pedido WHERE id_pedido = r.pedido_id)
      AND NOT EXISTS (FROM order_records WHERE lote_id = r.lote_id AND pedido_id = r.pedido_id)
    UNION
    SELECT id_registro FROM order_records AS r
    WHERE EXISTS (FROM pedido WHERE id_pedido = r.pedido_id)
       OR EXISTS (FROM order_records WHERE pedido_id = r.pedido_id AND id_registro < r.id_registro)
    UNION
    SELECT id_registro FROM customer_records AS r
    WHERE EXISTS (FROM tb_cliente WHERE email = r.email)
       OR EXISTS (FROM tb_cliente WHERE cpf = r.cpf)
       OR EXISTS (FROM customer_records WHERE email = r.email AND id_registro < r.id_registro)
       OR EXISTS (FROM customer_records WHERE cpf = r.cpf AND id_registro < r.id_registro)
    UNION
    SELECT id_registro FROM fields
    WHERE field = 'quantidade' AND try_cast(value AS INTEGER) < 1
       OR field = 'nota' AND try_cast(value AS INTEGER) NOT BETWEEN 1 AND 5
),
faulty AS (
    SELECT id_registro, lote_id FROM records
    WHERE id_registro NOT IN (SELECT id_registro FROM complete) OR id_registro IN (FROM conflicting)
),
accepted AS (FROM records ANTI JOIN faulty USING (lote_id)),
new_coupon_uses AS (
    SELECT min(id_registro) AS id_registro, pedido_id, resolved_id AS cupom_id
    FROM accepted AS a JOIN resolved_labels USING (id_registro)
    WHERE field = 'codigo' AND NOT EXISTS (FROM pedido_cupom WHERE pedido_id = a.pedido_id
        AND cupom_id = resolved_id)
    GROUP BY ALL
)
