WITH $feed_records,
occurrences (column_name, value, is_stored) AS (
    SELECT 'email', email, true FROM tb_cliente
    UNION ALL SELECT 'cpf', cpf, true FROM tb_cliente
    UNION ALL
    SELECT field, value, false FROM fields WHERE tabela = 'tb_cliente' AND field IN ('email', 'cpf')
)
SELECT column_name, value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS feed_rows
FROM occurrences
GROUP BY ALL
HAVING count(value) > 1
