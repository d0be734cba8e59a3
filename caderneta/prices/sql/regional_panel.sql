-- Fuel, basket, inflation, unemployment and development per state and month.
-- uses: fuel_index_month_state, basket_monthly_series, macro_revision_upsert, hdi_ingest
WITH grid AS (
    SELECT uf, state_name, data, year(data)::INT AS ano, month(data)::INT AS mes, upper(state_name) AS estado
    FROM (
        SELECT DISTINCT uf, state_name,
            unnest(generate_series(DATE '2022-01-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE AS data
        FROM municipalities
    )
), fuel AS (
    SELECT estado, ano, mes,
        max(preco_medio) FILTER (combustivel = 'gasolina') AS gasolina,
        max(preco_medio) FILTER (combustivel = 'etanol') AS etanol,
        max(preco_medio) FILTER (combustivel = 'diesel_s10') AS diesel_s10
    FROM fuel_index_month_state
    GROUP BY ALL
), basket AS (
    SELECT uf, ano, mes, avg(valor) AS cesta_basica
    FROM basket_monthly_series
    JOIN (FROM municipalities QUALIFY count(*) OVER (PARTITION BY city_name) = 1) ON cidade = city_name
    GROUP BY ALL
), indicators AS (
    SELECT localidade AS state_name, data, max(valor) FILTER (variavel = 'IPCA') AS inflacao,
        max(valor) FILTER (variavel = 'Desemprego') AS desemprego
    FROM macro_revision_upsert
    GROUP BY ALL
)
SELECT uf, state_name, ano, mes, gasolina, etanol, diesel_s10, cesta_basica, inflacao, desemprego,
    (SELECT avg(idhm_2010) FROM hdi_ingest WHERE hdi_ingest.uf = grid.uf) AS idhm
FROM grid
LEFT JOIN fuel USING (estado, ano, mes)
LEFT JOIN basket USING (uf, ano, mes)
LEFT JOIN indicators USING (state_name, data)
