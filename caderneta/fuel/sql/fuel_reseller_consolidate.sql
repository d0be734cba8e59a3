-- All station-level sheets as one table.
-- uses: fuel_data_rows
SELECT arquivo_origem, row_idx,
    cells[list_position(names, 'CÓDIGO')] AS codigo,
    cells[list_position(names, 'REVENDA')] AS revenda,
    cells[list_position(names, 'MUNICÍPIO')] AS municipio,
    cells[list_position(names, 'ESTADO')] AS estado,
    cells[list_position(names, 'BANDEIRA')] AS bandeira,
    cells[list_position(names, 'PRODUTO')] AS produto,
    cells[list_position(names, 'PREÇO DE REVENDA')] AS preco_texto,
    prices[list_position(names, 'PREÇO DE REVENDA')] AS preco,
    data_inicio, data_fim, ano, mes, semana_ano, periodo_string, tipo_dados
FROM fuel_data_rows
WHERE tipo_dados = 'revendas'
