-- Cost per city and month over all month rows.
-- uses: basket_cells
SELECT cidade, ano, regexp_extract(label, '\d\d')::INT AS mes, avg(cost::DOUBLE) AS valor,
    min(cost)::DOUBLE AS valor_min, max(cost)::DOUBLE AS valor_max, count(*) AS leituras
FROM basket_cells
WHERE row_idx > header_row AND cost IS NOT NULL AND cidade IS NOT NULL
    AND try_cast(regexp_extract(label, '^[\s\pZ]*(0[1-9]|1[0-2])-(\d{4})[\s\pZ]*$', 2) AS INT) = ano
GROUP BY ALL
