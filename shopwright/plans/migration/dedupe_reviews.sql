SELECT cliente_id AS customer_id, produto_id AS product_id, id_avaliacao AS review_id,
       nota AS rating, comentario AS comment, dt_avaliacao AS reviewed_at,
       count(*) OVER (PARTITION BY cliente_id, produto_id) - 1 AS dropped
FROM avaliacao_produto
QUALIFY row_number() OVER (PARTITION BY cliente_id, produto_id
                           ORDER BY dt_avaliacao DESC NULLS LAST, id_avaliacao DESC) = 1
