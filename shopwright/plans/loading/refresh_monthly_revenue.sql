WITH $feed_records, $resolved_labels,
all_orders AS (
    SELECT id_pedido, status_id, dt_pedido FROM pedido
    UNION ALL
    SELECT pedido_id, resolved_id,
           if(json_exists(doc, 'dt_pedido'), try_cast(doc ->> 'dt_pedido' AS TIMESTAMP), emitido_em)
    FROM complete JOIN resolved_labels USING (id_registro)
    WHERE field = 'status' AND resolved_id IS NOT NULL AND pedido_id NOT
        IN (SELECT id_pedido FROM pedido)
    QUALIFY id_registro = min(id_registro) OVER (PARTITION BY pedido_id)
),
all_lines AS (
    SELECT pedido_id, quantidade, preco_unitario FROM item_pedido
    UNION ALL
    SELECT pedido_id, try_cast(doc ->> 'quantidade' AS INTEGER) AS units,
           coalesce(try_cast(doc ->> 'preco_unitario' AS DECIMAL(10, 2)), preco_venda)
    FROM complete JOIN produto ON sku = (doc ->> 'sku')
    WHERE tabela = 'item_pedido' AND units > 0
),
refreshed AS (
    SELECT date_trunc('month', dt_pedido)::DATE AS month, count(DISTINCT id_pedido) AS order_count,
           sum(quantidade::DECIMAL(20, 0) * preco_unitario) AS gross_revenue
    FROM all_orders JOIN all_lines ON pedido_id = id_pedido
    WHERE status_id BETWEEN 2 AND 5
    GROUP BY ALL
)
SELECT refreshed.*,
       (earlier.order_count = refreshed.order_count
        AND earlier.gross_revenue = refreshed.gross_revenue) IS NOT TRUE AS changed
FROM refreshed LEFT JOIN ($monthly_revenue)
    AS earlier ON earlier.month IS NOT DISTINCT FROM refreshed.month
