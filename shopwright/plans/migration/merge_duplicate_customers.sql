WITH members (cliente_id, survivor, size) AS ($duplicate_customer_groups),
reviews AS (
    SELECT survivor, count(DISTINCT produto_id) AS kept, count(produto_id) AS written
    FROM members LEFT JOIN avaliacao_produto USING (cliente_id) GROUP BY ALL
),
addresses AS (
    SELECT survivor, count(id_endereco) AS address_count
    FROM members LEFT JOIN endereco_cliente USING (cliente_id) GROUP BY ALL
),
orders AS (
    SELECT survivor, size, count(id_pedido) AS order_count
    FROM members LEFT JOIN pedido USING (cliente_id) GROUP BY ALL
)
SELECT survivor AS customer_id, size - 1 AS accounts_removed, address_count, order_count,
       kept AS review_count, written - kept AS reviews_dropped
FROM orders JOIN addresses USING (survivor) JOIN reviews USING (survivor)
