-- The costs in the first dense row of each basket file.
-- uses: basket_cells
WITH dense AS (
    SELECT file_name, row_idx FROM basket_cells WHERE row_idx > header_row GROUP BY ALL HAVING count(cost) >= 10
)
SELECT ano, cidade, round(cost, 2)::DOUBLE AS valor_cesta_basica,
    if(ano < 2025, 'Jan-Dez ', 'Jan-Jul ') || ano AS periodo,
    file_name AS arquivo_origem, row_idx - 1 AS linha_origem, col_idx
FROM basket_cells
JOIN (SELECT file_name, min(row_idx) AS row_idx FROM dense GROUP BY ALL) USING (file_name, row_idx)
WHERE cost IS NOT NULL AND cidade IS NOT NULL
