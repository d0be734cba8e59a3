-- The three most frequent values of each non-numeric customer column.
-- uses: borrower_cells
SELECT coluna, (row_number() OVER (PARTITION BY coluna ORDER BY count(*) DESC, valor))::INT AS posicao, valor,
    count(*) AS ocorrencias, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM borrowers) AS pct
FROM borrower_cells
WHERE tipo != 'numerica' AND valor IS NOT NULL
GROUP BY coluna, valor
QUALIFY posicao <= 3
