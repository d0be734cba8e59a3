-- The data rows of the accepted fuel sheets, with every cell also read as a price.
-- uses: fuel_headers
SELECT file_name AS arquivo_origem, row_idx, cells, names, data_inicio, data_fim, tipo_dados,
    year(data_inicio)::INT AS ano,
    month(data_inicio)::INT AS mes,
    week(data_inicio)::INT AS semana_ano,
    data_inicio || ' a ' || data_fim AS periodo_string,
    list_transform(cells, lambda cell: try_cast(regexp_extract(
        replace(regexp_replace(cell, '[R$\s\v\x85\pZ]', '', 'g'), ',', '.'),
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
    ) AS DOUBLE)) AS prices
FROM fuel_headers JOIN fuel_sheet_rows USING (file_name)
WHERE row_idx > header_row AND list_count(cells) > 0
