-- Cities by their mean cost, dearest first.
-- uses: basket_consolidate
SELECT cidade,
    (row_number() OVER (ORDER BY avg(round(valor_cesta_basica * 100)) DESC, cidade))::INT AS posicao,
    round(avg(round(valor_cesta_basica * 100))) / 100 AS media_historica,
    min(valor_cesta_basica) AS valor_min, max(valor_cesta_basica) AS valor_max,
    count(*) AS registros, count(DISTINCT ano) AS anos_dados,
    posicao <= 5 AS entre_mais_caras, posicao > count(*) OVER () - 5 AS entre_mais_baratas
FROM basket_consolidate
GROUP BY cidade
