-- The city-level rows with their fuel category and numeric price.
-- uses: fuel_data_rows, fuel_summary_consolidate
SELECT city.*,
    CASE WHEN produto = 'GASOLINA COMUM' THEN 'gasolina'
         WHEN produto = 'ETANOL HIDRATADO' THEN 'etanol'
         WHEN produto = 'ÓLEO DIESEL' THEN 'diesel'
         WHEN produto = 'ÓLEO DIESEL S10' THEN 'diesel_s10'
         ELSE replace(lower(produto), ' ', '_') END AS combustivel,
    prices[list_position(names, 'PREÇO MÉDIO REVENDA')] AS preco
FROM fuel_summary_consolidate AS city JOIN fuel_data_rows USING (arquivo_origem, row_idx)
