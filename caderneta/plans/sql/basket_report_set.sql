-- The overall summary of the consolidated basket costs.
-- uses: basket_consolidate
SELECT count(*) AS total_registros, min(ano) AS periodo_inicial, max(ano) AS periodo_final,
    count(DISTINCT ano) AS total_anos, count(DISTINCT cidade) AS total_cidades,
    round(avg(round(valor_cesta_basica * 100))) / 100 AS valor_medio_geral,
    min(valor_cesta_basica) AS valor_minimo, max(valor_cesta_basica) AS valor_maximo,
    median(valor_cesta_basica) AS mediana, stddev_samp(valor_cesta_basica) AS desvio_padrao
FROM basket_consolidate
