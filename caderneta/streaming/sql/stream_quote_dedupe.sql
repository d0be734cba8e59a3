-- Each dated observation once.
SELECT DISTINCT site, city_text, uf, item_code, price_text, observed_at
FROM price_quotes
WHERE observed_at IS NOT NULL
