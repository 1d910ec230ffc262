-- Shared CTEs: the feed's distinct records, the readable ones, and a verdict on each listed field.
records AS (
    SELECT *,
           coalesce(tabela IN ('tb_cliente', 'endereco_cliente', 'pedido', 'item_pedido',
                               'pagamento', 'pedido_cupom', 'avaliacao_produto')
                    AND json_type(doc) = 'OBJECT', false) AS is_readable
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(dados) THEN dados END AS doc FROM carga_bruta)
),
readable AS (SELECT * FROM records WHERE is_readable),
listed_fields (tabela, field, kind, width, required) AS (
    VALUES ('tb_cliente', 'nome', 'text', 150, true),
           ('tb_cliente', 'email', 'text', 150, true),
           ('tb_cliente', 'cpf', 'text', 14, false),
           ('tb_cliente', 'telefone', 'text', 20, false),
           ('tb_cliente', 'dt_cadastro', 'time', NULL, false),
           ('tb_cliente', 'status', 'text', 1, false),
           ('endereco_cliente', 'email', 'label', NULL, true),
           ('endereco_cliente', 'logradouro', 'text', 200, true),
           ('endereco_cliente', 'numero', 'text', 10, false),
           ('endereco_cliente', 'complemento', 'text', 100, false),
           ('endereco_cliente', 'bairro', 'text', 100, false),
           ('endereco_cliente', 'cidade', 'text', 100, true),
           ('endereco_cliente', 'uf', 'text', 2, true),
           ('endereco_cliente', 'cep', 'text', 9, true),
           ('pedido', 'email', 'label', NULL, true),
           ('pedido', 'status', 'label', NULL, true),
           ('pedido', 'dt_pedido', 'time', NULL, false),
           ('pedido', 'valor_frete', 'money', NULL, false),
           ('pedido', 'valor_desconto', 'money', NULL, false),
           ('pedido', 'obs', 'text', NULL, false),
           ('item_pedido', 'sku', 'label', NULL, true),
           ('item_pedido', 'quantidade', 'int', NULL, true),
           ('item_pedido', 'preco_unitario', 'money', NULL, false),
           ('pagamento', 'forma', 'label', NULL, true),
           ('pagamento', 'valor', 'money', NULL, true),
           ('pagamento', 'dt_pagamento', 'time', NULL, false),
           ('pagamento', 'aprovado', 'boolean', NULL, false),
           ('pagamento', 'parcelas', 'int', NULL, false),
           ('pedido_cupom', 'codigo', 'label', NULL, true),
           ('avaliacao_produto', 'email', 'label', NULL, true),
           ('avaliacao_produto', 'sku', 'label', NULL, true),
           ('avaliacao_produto', 'nota', 'smallint', NULL, true),
           ('avaliacao_produto', 'comentario', 'text', NULL, false),
           ('avaliacao_produto', 'dt_avaliacao', 'time', NULL, false)
),
fields AS (
    SELECT id_registro, tabela, field, kind, required,
           json_exists(doc, field) AS given,
           json_extract_string(doc, field) AS value,
           CASE
               WHEN value IS NULL OR kind = 'label' THEN NULL
               WHEN kind = 'text' THEN CASE WHEN length(value) > width THEN 'too_long' END
               WHEN kind = 'boolean' THEN CASE WHEN value NOT
                   IN ('true', 'false') THEN 'malformed' END
               WHEN kind = 'time' THEN
                   CASE WHEN NOT regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                          OR try_cast(value AS TIMESTAMP)::VARCHAR IS DISTINCT FROM value
                        THEN 'malformed' END
               WHEN kind = 'money' THEN
                   CASE WHEN NOT regexp_full_match(value, '-?\d+(\.\d\d?)?') THEN 'malformed'
                        WHEN abs(try_cast(value AS DOUBLE)) >= 1e8 THEN 'out_of_range' END
               WHEN NOT regexp_full_match(value, '-?\d+') THEN 'malformed'
               WHEN try_cast(value AS INTEGER) IS NULL THEN 'out_of_range'
               WHEN kind = 'smallint' AND try_cast(value AS SMALLINT) IS NULL THEN 'out_of_range'
           END AS misfit
    FROM readable JOIN listed_fields USING (tabela)
),
complete AS (
    SELECT * FROM readable
    WHERE id_registro NOT IN (SELECT id_registro FROM fields
                              WHERE misfit IS NOT NULL OR required AND value IS NULL)
      AND (pedido_id IS NOT NULL OR tabela
          IN ('tb_cliente', 'endereco_cliente', 'avaliacao_produto'))
)
