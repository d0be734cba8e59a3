-- All city-level sheets as one table.
-- uses: fuel_data_rows
SELECT arquivo_origem, row_idx,
    cells[list_position(names, 'REGIÃO')] AS regiao,
    cells[list_position(names, 'ESTADO')] AS estado,
    cells[list_position(names, 'MUNICÍPIO')] AS municipio,
    cells[list_position(names, 'PRODUTO')] AS produto,
    cells[list_position(names, 'PREÇO MÉDIO REVENDA')] AS preco_texto,
    data_inicio, data_fim, ano, mes, semana_ano, periodo_string, tipo_dados
FROM fuel_data_rows
WHERE tipo_dados = 'resumo'
