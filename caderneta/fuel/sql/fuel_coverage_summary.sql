-- Time span and reach of both consolidated tables.
-- uses: fuel_summary_consolidate, fuel_reseller_consolidate
SELECT tipo_dados, count(*) AS registros, count(DISTINCT arquivo_origem) AS arquivos,
    min(data_inicio) AS data_inicio, max(data_fim) AS data_fim, count(DISTINCT data_inicio) AS semanas,
    array_to_string(list_sort(list(DISTINCT ano)), ',') AS anos,
    count(DISTINCT estado) AS estados, count(DISTINCT municipio) AS municipios
FROM (FROM fuel_summary_consolidate UNION ALL BY NAME FROM fuel_reseller_consolidate)
GROUP BY tipo_dados
