WITH whole_feed AS (FROM carga_bruta),
stored_customers AS (SELECT id_cliente, email, cpf FROM tb_cliente),
stored_orders AS (SELECT id_pedido FROM pedido),
first_load AS (
    WITH carga_bruta AS (FROM whole_feed WHERE id_registro % 5 <> 0),
    $feed_records, $resolved_labels, $screened_records
    SELECT a.*, cupom_id, tabela <> 'pedido_cupom' OR cupom_id IS NOT NULL AS wrote
    FROM accepted AS a LEFT JOIN new_coupon_uses USING (id_registro)
),
first_faults AS (
    WITH carga_bruta AS (FROM whole_feed WHERE id_registro % 5 <> 0),
    $feed_records, $resolved_labels, $screened_records
    FROM faulty
),
pending AS (
    WITH tb_cliente AS (
        FROM stored_customers UNION ALL
        SELECT 0, doc ->> 'email', doc ->> 'cpf' FROM first_load WHERE tabela = 'tb_cliente'
    ),
    pedido AS (FROM stored_orders UNION ALL SELECT pedido_id FROM first_load WHERE tabela = 'pedido'),
    $feed_records, $resolved_labels, $screened_records
    SELECT id_registro, lote_id, tabela, pedido_id, resolved_id AS cupom_id,
           id_registro IN (SELECT id_registro FROM faulty) AS is_faulty
    FROM records LEFT JOIN (FROM resolved_labels WHERE field = 'codigo') USING (id_registro)
    WHERE id_registro NOT IN (SELECT id_registro FROM first_load)
      AND lote_id IN (SELECT lote_id FROM records WHERE id_registro % 5 = 0)
),
second_load AS (
    SELECT id_registro,
           tabela <> 'pedido_cupom' OR used IS NULL
           AND id_registro = min(id_registro) OVER (PARTITION BY pedido_id, cupom_id) AS wrote
    FROM pending
    LEFT JOIN (SELECT pedido_id, cupom_id, true AS used FROM pedido_cupom
               UNION SELECT pedido_id, cupom_id, true FROM first_load) USING (pedido_id, cupom_id)
    WHERE lote_id NOT IN (SELECT lote_id FROM pending WHERE is_faulty)
)
SELECT r.lote_id AS batch_id, count(*) AS records,
       count(*) FILTER (id_registro % 5 = 0) AS new_records,
       if(new_records > 0, count(*) FILTER (is_faulty), count(first_faults.lote_id))
           AS faulty_records,
       CASE count(first_load.wrote) + count(second_load.wrote)
           WHEN count(*) THEN 'loaded' WHEN 0 THEN 'refused' ELSE 'partial' END AS outcome,
       count(*) FILTER (first_load.wrote) AS first_rows,
       count(*) FILTER (second_load.wrote) AS second_rows
FROM (SELECT DISTINCT id_registro, lote_id FROM whole_feed) AS r
LEFT JOIN first_load USING (id_registro) LEFT JOIN first_faults USING (id_registro)
LEFT JOIN pending USING (id_registro) LEFT JOIN second_load USING (id_registro)
GROUP BY r.lote_id
