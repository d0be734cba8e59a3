-- Six-month forecasts of every series from its two preceding months.
-- uses: macro_revision_upsert
WITH RECURSIVE lagged AS (
    SELECT variavel, localidade, data, valor AS y,
        max(valor) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS a,
        max(valor) OVER (series RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING) AS b
    FROM macro_revision_upsert
    WINDOW series AS (PARTITION BY variavel, localidade ORDER BY 12 * year(data) + month(data))
), fits AS (
    SELECT variavel, localidade, count(*)::INT AS fitted_months,
        (regr_slope(y, a) - regr_slope(y, b) * regr_slope(b, a)) / (1 - corr(a, b) ^ 2) AS phi1,
        (regr_slope(y, b) - regr_slope(y, a) * regr_slope(a, b)) / (1 - corr(a, b) ^ 2) AS phi2,
        avg(y) - phi1 * avg(a) - phi2 * avg(b) AS intercept
    FROM lagged
    WHERE a IS NOT NULL AND b IS NOT NULL
    GROUP BY variavel, localidade
    HAVING count(*) >= 12 AND var_pop(a) > 0 AND var_pop(b) > 0 AND 1 - corr(a, b) ^ 2 > 1e-12
), path AS (
    SELECT variavel, localidade, 0 AS horizon, max(data) AS target_month, arg_max(y, data) AS forecast,
        arg_max(a, data) AS previous
    FROM lagged
    WHERE a IS NOT NULL
    GROUP BY variavel, localidade
    UNION ALL
    SELECT variavel, localidade, horizon + 1, (target_month + INTERVAL 1 MONTH)::DATE,
        intercept + phi1 * forecast + phi2 * previous, forecast
    FROM path JOIN fits USING (variavel, localidade)
    WHERE horizon < 6
)
SELECT variavel, localidade, horizon, target_month, forecast, intercept, phi1, phi2, fitted_months
FROM path JOIN fits USING (variavel, localidade)
WHERE horizon > 0
