-- The monthly cost of a household's consumption per municipality.
-- uses: price_gap_fill
SELECT municipality_id, month_start, sum(quantity * price) AS cost, count(*)::INT AS num_items,
    (count(*) FILTER (imputed_level != 'direct'))::INT AS imputed_items, count(*) = 7 AS is_complete
FROM price_gap_fill
JOIN (
    VALUES ('cesta_basica', 1), ('aluguel', 1), ('agua', 1), ('glp', 1), ('energia', 150), ('gasolina', 30),
        ('transporte', 44)
) AS consumption (item_code, quantity) USING (item_code)
WHERE price IS NOT NULL
GROUP BY municipality_id, month_start
