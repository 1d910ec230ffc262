WITH both_models AS (
    SELECT *, false AS is_later FROM ($migrated_rows)
    UNION ALL
    SELECT *, true FROM (
        WITH tb_cliente AS (FROM tb_cliente_v2), endereco_cliente AS (FROM endereco_cliente_v2),
             pedido AS (FROM pedido_v2), item_pedido AS (FROM item_pedido_v2)
        FROM ($migrated_rows)
    )
),
actions AS (
    SELECT table_name, row_id, second_id,
           CASE WHEN bool_and(is_later) THEN 'inserted' WHEN NOT bool_or(is_later) THEN 'deleted'
                WHEN min(content) <> max(content) THEN 'updated' END AS action
    FROM both_models GROUP BY table_name, row_id, second_id
)
SELECT actions.*, change IS NULL AS indirect
FROM actions LEFT JOIN ($compare_exports) USING (table_name, row_id)
WHERE action IS NOT NULL
