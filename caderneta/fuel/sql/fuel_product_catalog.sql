-- Every spelling of a product with its category, and whether that is one of the standard ones.
-- uses: fuel_city_prices
SELECT produto, count(*) AS registros, min(data_inicio) AS primeira_semana, max(data_inicio) AS ultima_semana,
    combustivel AS categoria,
    regexp_full_match(produto, 'GASOLINA (COMUM|ADITIVADA)|ETANOL( HIDRATADO)?|(ÓLEO )?DIESEL( S10)?|GNV|GLP')
        AS padronizado
FROM fuel_city_prices
WHERE produto IS NOT NULL
GROUP BY produto, combustivel
