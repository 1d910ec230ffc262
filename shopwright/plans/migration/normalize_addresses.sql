WITH postcodes AS (
    SELECT cep, cidade AS city, uf AS state
    FROM endereco_cliente
    GROUP BY cep, cidade, uf
    QUALIFY row_number() OVER (PARTITION BY cep ORDER BY count(*) DESC, min(id_endereco)) = 1
)
SELECT id_endereco AS address_id, cep AS postcode, city, state,
       cidade <> city OR uf <> state AS is_exception,
       if(is_exception, cidade, NULL) AS own_city, if(is_exception, uf, NULL) AS own_state
FROM endereco_cliente JOIN postcodes USING (cep)
