-- Cost per city and year, as a wide table.
-- uses: basket_consolidate
SELECT cidade,
    max(cost) FILTER (ano = 2018) AS ano_2018,
    max(cost) FILTER (ano = 2019) AS ano_2019,
    max(cost) FILTER (ano = 2020) AS ano_2020,
    max(cost) FILTER (ano = 2021) AS ano_2021,
    max(cost) FILTER (ano = 2022) AS ano_2022,
    max(cost) FILTER (ano = 2023) AS ano_2023,
    max(cost) FILTER (ano = 2024) AS ano_2024,
    max(cost) FILTER (ano = 2025) AS ano_2025,
    (count(*) FILTER (copies > 1 AND ano BETWEEN 2018 AND 2025))::INT AS anos_repetidos
FROM (SELECT cidade, ano, avg(valor_cesta_basica) AS cost, count(*) AS copies FROM basket_consolidate GROUP BY ALL)
GROUP BY cidade
