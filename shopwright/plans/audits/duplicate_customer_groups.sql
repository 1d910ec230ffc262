WITH RECURSIVE cleaned AS (
    SELECT id_cliente AS id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS email,
           nullif(regexp_replace(cpf, '[^0-9]', '', 'g'), '') AS cpf
    FROM tb_cliente
),
links AS (
    SELECT a.id AS here, b.id AS there FROM cleaned AS a JOIN cleaned AS b USING (email)
    UNION
    SELECT a.id, b.id FROM cleaned AS a JOIN cleaned AS b USING (cpf)
),
reach AS (
    SELECT id AS customer_id, id AS reached FROM cleaned
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
HAVING group_size > 1
