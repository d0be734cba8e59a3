-- Every column name with its files, fill rate and roles.
-- uses: fuel_headers, fuel_data_rows
WITH catalog AS (
    SELECT tipo_dados, coluna, count(DISTINCT file_name) AS arquivos
    FROM (SELECT tipo_dados, file_name, unnest(names) AS coluna FROM fuel_headers)
    WHERE coluna != ''
    GROUP BY ALL
)
SELECT tipo_dados, coluna, arquivos,
    count(cells[list_position(names, coluna)]) AS valores,
    100.0::DOUBLE * valores / nullif(count(row_idx), 0) AS pct_preenchido,
    regexp_matches(lower(coluna), 'estado|uf|município|regiao|cidade') AS geografica,
    regexp_matches(lower(coluna), 'preço|preco|valor|media') AS preco,
    regexp_matches(lower(coluna), 'gasolina|etanol|diesel|gnv') AS combustivel
FROM catalog LEFT JOIN fuel_data_rows USING (tipo_dados)
GROUP BY tipo_dados, coluna, arquivos
