-- Revenue rows and years per source.
-- uses: state_revenue_ingest
SELECT fonte, count(*) AS registros, min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM state_revenue_ingest
GROUP BY fonte
