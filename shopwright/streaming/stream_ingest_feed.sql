WITH $feed_records
SELECT if(is_readable, tabela, 'quarantine') AS destination, emitido_em::DATE AS day,
       count(*) AS records, count(DISTINCT lote_id) AS batches
FROM records
GROUP BY ALL
