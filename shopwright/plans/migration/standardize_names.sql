SELECT * RENAME (id_produto AS id, nome_produto AS nome, dt_cadastro AS data_cadastro) FROM produto
