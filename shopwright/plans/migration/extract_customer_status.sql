SELECT id_cliente AS customer_id, status AS legacy_status, status_id::BIGINT AS status_id,
       status_label
FROM tb_cliente
LEFT JOIN (VALUES ('A', 1, 'Ativo'), ('I', 2, 'Inativo'), ('B', 3, 'Bloqueado'))
    AS statuses (letter, status_id, status_label) ON letter = coalesce(status, 'A')
