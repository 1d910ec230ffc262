WITH $foreign_key_values,
families AS (
    SELECT table_name, column_name, count(*) AS children
    FROM foreign_key_values
    WHERE NOT is_orphan
    GROUP BY table_name, column_name, value
),
links AS (
    SELECT table_name, column_name, parent_table,
           (SELECT count(*) FROM parent_keys WHERE parent_table = link.parent_table) AS parent_rows
    FROM foreign_keys AS link
    WHERE parent_table NOT IN ('status_pedido', 'forma_pagamento')
)
SELECT table_name AS child_table, column_name AS child_column, parent_table, parent_rows,
       coalesce(sum(children), 0)::BIGINT AS child_rows,
       parent_rows - count(children) AS childless_parents,
       min(children) AS min_children, max(children) AS max_children,
       if(max(children) > 1, '1:N', '1:1') AS cardinality,
       table_name IN ('estoque_produto', 'pedido_cupom') AS many_to_many
FROM links LEFT JOIN families USING (table_name, column_name)
GROUP BY table_name, column_name, parent_table, parent_rows
