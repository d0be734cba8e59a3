-- Rows, span and places per variable and in total.
-- uses: macro_series_ingest
SELECT coalesce(variavel, 'total') AS variavel, count(*) AS registros, min(data) AS primeiro_mes,
    max(data) AS ultimo_mes, count(DISTINCT localidade) AS localidades
FROM macro_series_ingest
GROUP BY ROLLUP (macro_series_ingest.variavel)
HAVING count(*) > 0
