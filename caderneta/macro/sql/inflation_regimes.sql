-- Unbroken runs of months above, or not above, the median of national inflation.
-- uses: macro_revision_upsert
WITH months AS (
    SELECT data, valor, if(valor > median(valor) OVER (), 'high', 'low') AS regime
    FROM macro_revision_upsert
    WHERE variavel = 'IPCA' AND localidade = 'Brasil'
), marked AS (
    SELECT *, coalesce(lag(regime) OVER w != regime OR lag(data) OVER w + INTERVAL 1 MONTH != data, true) AS starts
    FROM months
    WINDOW w AS (ORDER BY data)
)
SELECT min(data) AS starts_on, last_day(max(data)) AS ends_on, regime, count(*)::INT AS month_count,
    avg(valor) AS mean_inflation
FROM (SELECT *, sum(starts::INT) OVER (ORDER BY data) AS run FROM marked)
GROUP BY run, regime
