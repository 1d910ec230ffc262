SELECT product_id, count(*) AS review_count,
       (sign(sum(rating)) * ((200 * abs(sum(rating)) + count(*)) // (2 * count(*)))
           * 0.01)::DECIMAL(12, 2) AS avg_rating,
       count(*) FILTER (rating <= 2) AS low_rating_count
FROM ($dedupe_reviews)
GROUP BY product_id
HAVING review_count >= 3
