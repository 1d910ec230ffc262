SELECT * FROM produto
