-- The column layouts of each kind of sheet, compared with the commonest one.
-- uses: fuel_headers
WITH layouts AS (
    SELECT tipo_dados, array_to_string(names, '|') AS layout, max(len(names))::INT AS colunas,
        count(*) AS arquivos, sum(data_rows)::BIGINT AS registros, min(data_inicio) AS primeira_semana,
        max(data_inicio) AS ultima_semana,
        list_distinct(list_filter(min(names), lambda name: name != '')) AS own
    FROM fuel_headers
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER by_use = 1 AS usual, first(own) OVER by_use AS common
    FROM layouts
    WINDOW by_use AS (PARTITION BY tipo_dados ORDER BY arquivos DESC, layout)
)
SELECT * EXCLUDE (own, common),
    (len(common) - len(list_intersect(own, common)))::INT AS faltantes,
    (len(own) - len(list_intersect(own, common)))::INT AS extras
FROM ranked
