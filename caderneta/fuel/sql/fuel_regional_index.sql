-- Monthly statistics of every price column for every place column.
-- uses: fuel_headers, fuel_data_rows
WITH all_names AS (
    SELECT DISTINCT unnest(names) AS name FROM fuel_headers WHERE tipo_dados = 'resumo'
), readings AS (
    SELECT ano, mes, place.name AS tipo_regiao, cells[list_position(names, place.name)] AS regiao,
        price.name AS coluna_preco, prices[list_position(names, price.name)] AS preco
    FROM fuel_data_rows
    JOIN all_names AS place ON regexp_matches(lower(place.name), 'estado|uf|região|regiao')
    JOIN all_names AS price
        ON regexp_matches(lower(price.name), 'preço|preco|valor|media') AND price.name NOT ILIKE '%data%'
    WHERE tipo_dados = 'resumo'
)
SELECT ano, mes, tipo_regiao, regiao, coluna_preco, count(*) AS registros_base, avg(preco) AS media,
    median(preco) AS mediana, min(preco) AS minimo, max(preco) AS maximo, stddev_samp(preco) AS desvio
FROM readings
WHERE regiao IS NOT NULL
GROUP BY ALL
