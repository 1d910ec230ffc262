-- Shared CTE: every label of a readable record, with the stored id that it names.
resolved_labels AS (
    SELECT id_registro, field, value AS label,
           CASE field
               WHEN 'email' THEN (SELECT min(id_cliente) FROM tb_cliente WHERE email = value)
               WHEN 'sku' THEN (SELECT min(id_produto) FROM produto WHERE sku = value)
               WHEN 'codigo' THEN (SELECT min(id_cupom) FROM cupom_desconto WHERE codigo = value)
               WHEN 'status' THEN list_position(['Aguardando Pagamento', 'Pago', 'Em Separação',
                                                 'Enviado', 'Entregue', 'Cancelado'], value)
               WHEN 'forma' THEN list_position(['Cartão de Crédito', 'Cartão de Débito', 'Boleto',
                   'Pix'], value)
           END AS resolved_id
    FROM fields
    WHERE kind = 'label'
)
