-- Human development per state and nationwide.
-- uses: hdi_ingest
SELECT uf, count(*) AS municipios, avg(idhm_2010) AS idhm_medio, max(idhm_2010) AS idhm_max,
    min(idhm_2010) AS idhm_min,
    first(municipio ORDER BY idhm_2010 DESC, ranking_nacional, municipio) AS melhor_municipio,
    first(municipio ORDER BY idhm_2010, ranking_nacional, municipio) AS pior_municipio,
    count(*) FILTER (categoria_idh = 'Muito Alto') AS muito_alto,
    count(*) FILTER (categoria_idh = 'Alto') AS alto,
    count(*) FILTER (categoria_idh = 'Médio') AS medio,
    count(*) FILTER (categoria_idh = 'Baixo') AS baixo
FROM (SELECT * FROM hdi_ingest WHERE uf IS NOT NULL UNION ALL SELECT * REPLACE ('TOTAL' AS uf) FROM hdi_ingest)
GROUP BY uf
