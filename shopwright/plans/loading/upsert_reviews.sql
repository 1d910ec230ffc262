WITH $feed_records,
versions (customer_id, product_id, rating, comment, reviewed_at, incoming, id) AS (
    SELECT cliente_id, produto_id, nota, comentario, dt_avaliacao, false, id_avaliacao
           FROM avaliacao_produto
    UNION ALL
    SELECT id_cliente, id_produto, try_cast(doc ->> 'nota' AS SMALLINT), doc ->> 'comentario',
           if(json_exists(doc, 'dt_avaliacao'), try_cast(doc ->> 'dt_avaliacao' AS TIMESTAMP),
               emitido_em),
           true, id_registro
    FROM complete JOIN tb_cliente ON email = (doc ->> 'email') JOIN produto ON sku = (doc ->> 'sku')
    WHERE tabela = 'avaliacao_produto' AND try_cast(doc ->> 'nota' AS SMALLINT) BETWEEN 1 AND 5
)
SELECT customer_id, product_id, rating, comment, reviewed_at,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER (PARTITION BY customer_id, product_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY customer_id, product_id
                           ORDER BY reviewed_at DESC NULLS LAST, incoming DESC, id DESC) = 1
