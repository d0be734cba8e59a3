-- Cost statistics per year, and the change against the calendar year before.
-- uses: basket_consolidate
WITH years AS (
    SELECT ano, avg(round(valor_cesta_basica * 100)) AS cents, min(valor_cesta_basica) AS minimo,
        max(valor_cesta_basica) AS maximo, round(stddev_samp(valor_cesta_basica), 2) AS desvio_padrao,
        count(*) AS registros, count(DISTINCT cidade) AS cidades
    FROM basket_consolidate
    GROUP BY ano
)
SELECT this.ano, round(this.cents) / 100 AS media, this.* EXCLUDE (ano, cents),
    100 * (this.cents - earlier.cents) / earlier.cents AS variacao_pct
FROM years AS this LEFT JOIN years AS earlier ON earlier.ano = this.ano - 1
