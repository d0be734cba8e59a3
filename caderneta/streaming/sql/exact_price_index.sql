-- The running price index, with all prices and the exact number of cities in place of its two estimates.
-- uses: priced_quotes
SELECT item_code, upper(trim(uf)) AS uf, month_start, count(*) AS num_registros, avg(price) AS preco_medio,
    min(price) AS preco_min, max(price) AS preco_max, stddev_samp(price) AS preco_std,
    list(price) AS prices, count(DISTINCT city_text) AS cities
FROM priced_quotes
WHERE regexp_full_match(upper(trim(uf)), '[A-Z]{2}')
GROUP BY 1, 2, 3
