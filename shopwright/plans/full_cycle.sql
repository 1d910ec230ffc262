-- Appends the accepted records to the export, with the columns that the migration judges rows by,
-- and migrates the result.
WITH $feed_records, $resolved_labels, $screened_records, $highest_ids,
numbered AS (
    SELECT *, highest + row_number() OVER (PARTITION BY tabela ORDER BY id_registro) AS new_id
    FROM accepted LEFT JOIN highest_ids USING (tabela)
),
all_customers AS (
    FROM tb_cliente UNION ALL BY NAME
    SELECT new_id AS id_cliente, doc ->> 'email' AS email, doc ->> 'cpf' AS cpf,
           doc ->> 'status' AS status
    FROM numbered WHERE tabela = 'tb_cliente'
),
added AS (
    SELECT *,
           (SELECT min(id_cliente) FROM all_customers WHERE email = (doc ->> 'email'))
               AS cliente_id,
           (SELECT min(resolved_id) FROM resolved_labels
            WHERE id_registro = numbered.id_registro AND field <> 'email') AS label_id
    FROM numbered
),
all_addresses AS (
    FROM endereco_cliente UNION ALL BY NAME
    SELECT new_id AS id_endereco, cliente_id,
           new_id = min(new_id) OVER (PARTITION BY cliente_id)
               AND cliente_id NOT IN (SELECT cliente_id FROM endereco_cliente) AS principal
    FROM added WHERE tabela = 'endereco_cliente'
),
all_orders AS (
    FROM pedido UNION ALL BY NAME
    SELECT pedido_id AS id_pedido, cliente_id, label_id AS status_id,
           try_cast(doc ->> 'valor_frete' AS DECIMAL(10, 2)) AS valor_frete,
           try_cast(doc ->> 'valor_desconto' AS DECIMAL(10, 2)) AS valor_desconto
    FROM added WHERE tabela = 'pedido'
),
all_lines AS (
    FROM item_pedido UNION ALL BY NAME
    SELECT new_id AS id_item, pedido_id, label_id AS produto_id,
           try_cast(doc ->> 'quantidade' AS INTEGER) AS quantidade,
           coalesce(try_cast(doc ->> 'preco_unitario' AS DECIMAL(10, 2)), preco_venda)
               AS preco_unitario
    FROM added JOIN produto ON id_produto = label_id WHERE tabela = 'item_pedido'
),
all_payments AS (
    FROM pagamento UNION ALL BY NAME
    SELECT new_id AS id_pagamento, pedido_id, label_id AS forma_id,
           try_cast(doc ->> 'valor' AS DECIMAL(10, 2)) AS valor,
           try_cast(doc ->> 'parcelas' AS INTEGER) AS parcelas
    FROM added WHERE tabela = 'pagamento'
),
all_reviews AS (
    FROM avaliacao_produto UNION ALL BY NAME
    SELECT new_id AS id_avaliacao, cliente_id, label_id AS produto_id,
           try_cast(doc ->> 'nota' AS SMALLINT) AS nota,
           if(json_exists(doc, 'dt_avaliacao'), try_cast(doc ->> 'dt_avaliacao' AS TIMESTAMP),
               emitido_em)
               AS dt_avaliacao
    FROM added WHERE tabela = 'avaliacao_produto'
),
all_coupon_uses AS (FROM pedido_cupom UNION ALL SELECT pedido_id, cupom_id FROM new_coupon_uses),
appended AS (
    SELECT tabela AS table_name, count(*) AS n
    FROM accepted
    WHERE tabela <> 'pedido_cupom' OR id_registro IN (SELECT id_registro FROM new_coupon_uses)
    GROUP BY ALL
),
migrated AS (
    WITH tb_cliente AS (FROM all_customers), endereco_cliente AS (FROM all_addresses),
         pedido AS (FROM all_orders), item_pedido AS (FROM all_lines),
             pagamento AS (FROM all_payments),
         avaliacao_produto AS (FROM all_reviews), pedido_cupom AS (FROM all_coupon_uses)
    FROM ($migrate_model)
)
SELECT table_name, input_rows - coalesce(n, 0) AS exported_rows, coalesce(n, 0) AS appended_rows,
       written AS normalized_rows
FROM migrated LEFT JOIN appended USING (table_name)
