WITH $table_cells, $foreign_key_values,
may_be_null (column_name) AS (
    SELECT unnest(['cpf', 'telefone', 'numero', 'complemento', 'bairro', 'cat_pai', 'descricao',
                   'categoria_id', 'fornecedor_id', 'obs', 'dt_pagamento', 'comentario',
                   'percentual', 'valor_fixo', 'dt_validade'])
)
SELECT table_name, 'not_null' AS kind, column_name AS column_names, row_count - filled AS violations
FROM column_counts ANTI JOIN may_be_null USING (column_name)
UNION ALL
SELECT table_name, if(position = 1, 'primary_key', 'unique'), column_name, filled - distinct_count
FROM column_counts
WHERE position = 1 AND table_name NOT IN ('estoque_produto', 'pedido_cupom')
   OR column_name IN ('email', 'cpf', 'sku', 'codigo')
UNION ALL
SELECT 'estoque_produto', 'primary_key', 'produto_id,deposito_id',
       count(*) - count(DISTINCT (produto_id, deposito_id)) FROM estoque_produto
UNION ALL
SELECT 'pedido_cupom', 'primary_key', 'pedido_id,cupom_id',
       count(*) - count(DISTINCT (pedido_id, cupom_id)) FROM pedido_cupom
UNION ALL
SELECT 'avaliacao_produto', 'unique', 'produto_id,cliente_id',
       count(*) - count(DISTINCT (produto_id, cliente_id)) FROM avaliacao_produto
UNION ALL
SELECT table_name, 'foreign_key', column_name, count(*) FILTER (is_orphan)
FROM (SELECT table_name, column_name FROM foreign_keys)
LEFT JOIN foreign_key_values USING (table_name, column_name)
GROUP BY ALL
UNION ALL
SELECT 'tb_cliente', 'foreign_key', 'status', count(*) FROM tb_cliente WHERE status NOT
       IN ('A', 'I', 'B')
UNION ALL
SELECT table_name, 'check', column_name, count(row_id)
FROM table_columns LEFT JOIN ($check_value_ranges) USING (table_name, column_name)
WHERE data_type IN ('int', 'smallint') OR data_type LIKE 'decimal%'
GROUP BY ALL
UNION ALL
SELECT 'cupom_desconto', 'check', 'percentual,valor_fixo', count(*) FROM ($check_coupon_kind)
