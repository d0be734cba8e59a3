-- The twenty best-ranked municipalities.
-- uses: hdi_ingest
SELECT (row_number() OVER (ORDER BY ranking_nacional, municipio, uf NULLS LAST))::INT AS posicao,
    * EXCLUDE (url_fonte, timestamp_coleta, ano_censo)
FROM hdi_ingest
QUALIFY posicao <= 20
