-- The status of the three macroeconomic data sets.
-- uses: macro_series_ingest, state_revenue_ingest, hdi_ingest
SELECT dataset, if(registros > 0, 'coletado', 'erro') AS status, registros, if(registros > 0, width, 0) AS colunas,
    100 * avg((registros > 0)::DOUBLE) OVER () AS taxa_sucesso
FROM (
    SELECT 'series' AS dataset, count(*) AS registros, 10 AS width FROM macro_series_ingest
    UNION ALL
    SELECT 'revenue', count(*), 7 FROM state_revenue_ingest
    UNION ALL
    SELECT 'hdi', count(*), 11 FROM hdi_ingest
)
