WITH used AS (
    SELECT id_cupom, codigo AS code, count(*) AS use_count, count(valor_desconto) AS known,
           (100 * sum(valor_desconto))::HUGEINT AS cents
    FROM pedido_cupom JOIN pedido ON id_pedido = pedido_id
        JOIN cupom_desconto ON id_cupom = cupom_id
    GROUP BY ALL
)
SELECT code, use_count, cents * 0.01 AS total_discount,
       (sign(cents) * ((2 * abs(cents) + known) // (2 * known)) * 0.01)::DECIMAL(10, 2)
           AS avg_discount
FROM used
ORDER BY use_count DESC, code
