-- The customer profile, apart from its example values.
-- uses: borrower_cells
SELECT coluna, tipo, count(*) AS registros, count(DISTINCT valor) AS valores_unicos,
    count(*) - count(valor) AS valores_faltantes,
    round(100.0::DOUBLE * valores_faltantes / registros, 2) AS pct_faltantes,
    min(number)::DOUBLE AS minimo, max(number)::DOUBLE AS maximo, round(avg(number), 2) AS media,
    round(median(number), 2)::DOUBLE AS mediana, round(stddev_samp(number), 2) AS desvio_padrao
FROM (SELECT *, if(tipo = 'numerica', try_cast(valor AS DECIMAL(30, 8)), NULL) AS number FROM borrower_cells)
GROUP BY coluna, tipo
