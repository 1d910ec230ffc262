WITH claims (table_name, determinant, dependent, pairs) AS (
    SELECT 'endereco_cliente', 'cep', 'cidade', list([cep, cidade]) FROM endereco_cliente
    UNION ALL SELECT 'endereco_cliente', 'cep', 'uf', list([cep, uf]) FROM endereco_cliente
    UNION ALL SELECT 'endereco_cliente', 'cidade', 'uf', list([cidade, uf]) FROM endereco_cliente
    UNION ALL SELECT 'produto', 'sku', 'nome_produto', list([sku, nome_produto]) FROM produto
    UNION ALL SELECT 'estoque_produto', 'produto_id', 'qtd_disponivel',
                     list([produto_id, qtd_disponivel]::VARCHAR[]) FROM estoque_produto
    UNION ALL SELECT 'pedido', 'endereco_entrega_id', 'cliente_id',
                     list([endereco_entrega_id, cliente_id]::VARCHAR[]) FROM pedido
    UNION ALL SELECT 'item_pedido', 'produto_id', 'preco_unitario',
                     list([produto_id::VARCHAR, preco_unitario::VARCHAR]) FROM item_pedido
    UNION ALL SELECT 'item_pedido', 'pedido_id,produto_id', 'preco_unitario',
                     list([pedido_id || ',' || produto_id, preco_unitario::VARCHAR])
                         FROM item_pedido
    UNION ALL SELECT 'pagamento', 'pedido_id', 'forma_id',
                     list([pedido_id, forma_id]::VARCHAR[]) FROM pagamento
),
variants AS (
    SELECT table_name, determinant, dependent, pair[1] AS given, pair[2] AS implied, count(*) AS n
    FROM (SELECT * EXCLUDE (pairs), unnest(pairs) AS pair FROM claims)
    WHERE given IS NOT NULL
    GROUP BY ALL
),
grouped AS (
    SELECT table_name, determinant, dependent, given, sum(n) AS size, sum(n) - max(n) AS strays
    FROM variants
    GROUP BY ALL
)
SELECT table_name, determinant, dependent, count(given) AS group_count,
       count(*) FILTER (strays > 0) AS violating_groups,
           coalesce(sum(strays), 0)::BIGINT AS rows_to_fix,
       violating_groups = 0 AS holds, holds AND (max(size) > 1) IS TRUE AS breaks_3nf
FROM (SELECT * EXCLUDE (pairs) FROM claims)
    LEFT JOIN grouped USING (table_name, determinant, dependent)
GROUP BY table_name, determinant, dependent
