WITH sales AS (
    SELECT id_item AS item_id, produto_id AS product_id, dt_pedido AS sold_at,
           preco_unitario AS unit_price, quantidade,
           row_number() OVER (PARTITION BY produto_id ORDER BY dt_pedido, id_item) AS place
    FROM item_pedido JOIN pedido ON pedido_id = id_pedido
    WHERE dt_pedido IS NOT NULL
),
runs AS (
    SELECT product_id, unit_price AS price, min(place) AS place, min(sold_at) AS valid_from
    FROM (SELECT *, place - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY place)
                        AS run
          FROM sales)
    GROUP BY product_id, unit_price, run
    HAVING count(*) >= 3
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY place) AS valid_to
    FROM (FROM runs
          QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY place))
)
SELECT item_id, s.product_id, sold_at, unit_price, price AS prevailing_price, valid_from, valid_to,
       (quantidade::DECIMAL(20, 0) * (price - unit_price))::DECIMAL(38, 2) AS revenue_gap
FROM sales AS s
LEFT JOIN periods AS p
  ON p.product_id = s.product_id AND valid_from <= sold_at
 AND sold_at < coalesce(valid_to, 'infinity')
