-- The years inside each survey's span that have no file.
-- uses: basket_files
SELECT survey, ano::INT AS ano, primeiro_ano, ultimo_ano
FROM (
    SELECT survey, unnest(generate_series(min(ano), max(ano))) AS ano, min(ano) AS primeiro_ano,
        max(ano) AS ultimo_ano
    FROM basket_files
    GROUP BY survey
)
ANTI JOIN basket_files USING (survey, ano)
