-- The customer columns by type.
-- uses: borrower_cells
SELECT tipo, count(DISTINCT coluna) AS colunas, string_agg(DISTINCT coluna, ',' ORDER BY coluna) AS nomes,
    100.0::DOUBLE * count(valor) / count(*) AS pct_preenchido
FROM borrower_cells
GROUP BY tipo
