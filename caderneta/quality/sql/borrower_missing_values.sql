-- The customer columns with gaps.
-- uses: borrower_cells
SELECT coluna, count(*) - count(valor) AS valores_faltantes,
    100.0::DOUBLE * valores_faltantes / count(*) AS pct_faltantes,
    (SELECT count(*) FROM borrower_cells) AS total_celulas,
    (SELECT count(*) FROM borrower_cells WHERE valor IS NULL) AS celulas_faltantes
FROM borrower_cells
GROUP BY coluna
HAVING valores_faltantes > 0
