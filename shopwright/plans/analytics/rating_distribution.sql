WITH reviews AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY produto_id, cliente_id
                                           ORDER BY dt_avaliacao DESC NULLS LAST,
                                               id_avaliacao DESC) = 1
                   THEN nota END AS latest
    FROM avaliacao_produto
    WHERE produto_id IN (SELECT id_produto FROM produto)
)
SELECT produto_id AS product_id, count(*) AS review_count,
       count_if(nota = 1)::BIGINT AS stars_1, count_if(nota = 2)::BIGINT AS stars_2,
       count_if(nota = 3)::BIGINT AS stars_3, count_if(nota = 4)::BIGINT AS stars_4,
       count_if(nota = 5)::BIGINT AS stars_5,
       (sign(sum(nota)) * ((200 * abs(sum(nota)) + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(12,
           2)
           AS avg_rating,
       count(DISTINCT cliente_id) AS reviewer_count,
       (sign(sum(latest)) * ((200 * abs(sum(latest)) + count(latest)) // (2 * count(latest)))
           * 0.01)::DECIMAL(12, 2) AS avg_latest_rating
FROM reviews
GROUP BY produto_id
