SELECT id_produto AS product_id, nome_produto AS product_name,
       count(*) AS review_count,
       (sign(sum(nota)) * ((200 * abs(sum(nota)) + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(12,
           2)
           AS avg_rating,
       count_if(nota <= 2)::BIGINT AS low_rating_count
FROM avaliacao_produto JOIN produto ON id_produto = produto_id
GROUP BY ALL
HAVING review_count >= 3
ORDER BY avg_rating DESC, review_count DESC, product_id
LIMIT 15
