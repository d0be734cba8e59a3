-- Monthly price statistics per fuel and state.
-- uses: fuel_city_prices
SELECT combustivel, ano, mes, estado, avg(preco) AS preco_medio, median(preco) AS preco_mediano,
    min(preco) AS preco_min, max(preco) AS preco_max, stddev_samp(preco) AS preco_std,
    count(DISTINCT municipio) AS num_municipios, count(*) AS num_registros
FROM fuel_city_prices
WHERE combustivel IS NOT NULL AND estado IS NOT NULL
GROUP BY ALL
HAVING count(preco) > 0
