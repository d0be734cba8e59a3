-- The first filled cell of every city column.
-- uses: basket_cells
WITH firsts AS (
    SELECT file_name, col_idx, row_idx, cell,
        try_cast(regexp_extract(content, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS valor
    FROM basket_cells
    WHERE row_idx > header_row AND cell IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, col_idx ORDER BY row_idx) = 1
)
SELECT file_name AS arquivo, col_idx, ano, cidade, row_idx, cell AS valor_texto,
    CASE WHEN cell IS NULL THEN 'nulo' WHEN valor IS NULL THEN 'texto' ELSE 'numerico' END AS tipo, valor
FROM (SELECT DISTINCT file_name, col_idx, ano, cidade FROM basket_cells WHERE cidade IS NOT NULL)
LEFT JOIN firsts USING (file_name, col_idx)
