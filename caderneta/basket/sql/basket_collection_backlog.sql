-- Every survey's yearly periods from 2018 to July 2025, held or pending.
-- uses: basket_files
WITH wanted AS (
    SELECT survey, ano::INT AS ano, '01' || ano AS data_inicial, if(ano = 2025, '07', '12') || ano AS data_final
    FROM (SELECT DISTINCT survey, unnest(generate_series(2018, 2025)) AS ano FROM basket_files)
)
SELECT wanted.*, if(count(file_name) > 0, 'existente', 'pendente') AS status, min(file_name) AS arquivo
FROM wanted
LEFT JOIN basket_files AS held
    ON held.survey = wanted.survey AND regexp_matches(file_name, data_inicial || '.*' || data_final)
GROUP BY ALL
