-- Each usable observation once, with its price and municipality.
-- uses: priced_quotes, place_name_match
SELECT min(quote_id) AS quote_id, site, municipality_id, item_code, price, observed_at,
    min(received_at) AS received_at, month_start
FROM priced_quotes JOIN place_name_match USING (city_text, uf)
WHERE municipality_id IS NOT NULL
GROUP BY site, city_text, uf, item_code, price_text, observed_at, municipality_id, price, month_start
