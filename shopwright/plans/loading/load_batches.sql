WITH $feed_records, $resolved_labels, $screened_records
SELECT records.lote_id AS batch_id, count(*) AS records,
       count(faulty.id_registro) AS faulty_records,
       faulty_records = 0 AS loaded,
       if(loaded, count(*) FILTER (tabela <> 'pedido_cupom' OR cupom_id IS NOT NULL), 0)
           AS rows_written
FROM records LEFT JOIN faulty USING (id_registro) LEFT JOIN new_coupon_uses USING (id_registro)
GROUP BY records.lote_id
