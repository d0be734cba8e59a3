-- What is stored for each fuel category.
-- uses: fuel_city_prices
SELECT combustivel AS combustivel_categoria, count(*) AS registros, min(data_inicio) AS data_inicio,
    max(data_fim) AS data_fim, count(DISTINCT estado) AS estados
FROM fuel_city_prices
WHERE produto IS NOT NULL
GROUP BY combustivel
