-- The costs in the row directly below each basket file's header.
-- uses: basket_cells
SELECT ano, cidade, round(cost, 2)::DOUBLE AS valor_cesta_basica,
    if(ano < 2025, 'Jan-Dez ', 'Jan-Jul ') || ano AS periodo,
    file_name AS arquivo_origem, row_idx - 1 AS linha_origem, col_idx
FROM basket_cells AS here
WHERE cost IS NOT NULL AND cidade IS NOT NULL AND row_idx = (
    SELECT min(row_idx) FROM basket_sheet_rows WHERE file_name = here.file_name AND row_idx > here.header_row
)
