-- Six-month joint forecasts of inflation (i) and unemployment (u) per place.
-- uses: macro_revision_upsert
WITH RECURSIVE complete AS (
    SELECT localidade, data, prices.valor AS i, jobs.valor AS u
    FROM macro_revision_upsert AS prices JOIN macro_revision_upsert AS jobs USING (localidade, data)
    WHERE prices.variavel = 'IPCA' AND jobs.variavel = 'Desemprego'
), pairs AS (
    SELECT this.*, earlier.i AS a, earlier.u AS b
    FROM complete AS this
    JOIN complete AS earlier ON earlier.localidade = this.localidade AND earlier.data + INTERVAL 1 MONTH = this.data
), fits AS (
    SELECT localidade, count(*)::INT AS fitted_months, 1 - corr(a, b) ^ 2 AS free,
        (regr_slope(i, a) - regr_slope(i, b) * regr_slope(b, a)) / free AS i_on_i,
        (regr_slope(i, b) - regr_slope(i, a) * regr_slope(a, b)) / free AS i_on_u,
        (regr_slope(u, a) - regr_slope(u, b) * regr_slope(b, a)) / free AS u_on_i,
        (regr_slope(u, b) - regr_slope(u, a) * regr_slope(a, b)) / free AS u_on_u,
        avg(i) - i_on_i * avg(a) - i_on_u * avg(b) AS i_constant,
        avg(u) - u_on_i * avg(a) - u_on_u * avg(b) AS u_constant
    FROM pairs
    GROUP BY localidade
    HAVING count(*) >= 12 AND var_pop(a) > 0 AND var_pop(b) > 0 AND free > 1e-12
), path AS (
    SELECT localidade, 0 AS horizon, max(data) AS target_month, arg_max(i, data) AS inflacao,
        arg_max(u, data) AS desemprego
    FROM complete
    GROUP BY localidade
    UNION ALL
    SELECT localidade, horizon + 1, (target_month + INTERVAL 1 MONTH)::DATE,
        i_constant + i_on_i * inflacao + i_on_u * desemprego, u_constant + u_on_i * inflacao + u_on_u * desemprego
    FROM path JOIN fits USING (localidade)
    WHERE horizon < 6
)
SELECT path.*, fitted_months FROM path JOIN fits USING (localidade) WHERE horizon > 0
