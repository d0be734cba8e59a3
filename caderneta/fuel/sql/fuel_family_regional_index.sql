-- Monthly price statistics per fuel family, for states and for regions.
-- uses: fuel_city_prices
SELECT
    CASE WHEN regexp_matches(lower(produto), 'gasolin') THEN 'gasolina'
         WHEN regexp_matches(lower(produto), 'etanol|alcool|álcool') THEN 'etanol'
         WHEN regexp_matches(lower(produto), 'diesel') THEN 'diesel'
         WHEN regexp_matches(lower(produto), 'gnv|gás natural') THEN 'gnv'
         ELSE 'outro' END AS familia,
    ano, mes, tipo_regiao, place AS regiao, count(*) AS registros_base, count(preco) AS precos,
    avg(preco) AS media, median(preco) AS mediana, min(preco) AS minimo, max(preco) AS maximo,
    stddev_samp(preco) AS desvio
FROM (
    SELECT produto, ano, mes, preco, 'ESTADO' AS tipo_regiao, estado AS place FROM fuel_city_prices
    UNION ALL
    SELECT produto, ano, mes, preco, 'REGIÃO', regiao FROM fuel_city_prices
)
WHERE place IS NOT NULL
GROUP BY ALL
