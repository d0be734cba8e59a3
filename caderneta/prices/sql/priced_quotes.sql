-- Every delivered quote that has a price and a time of observation.
SELECT *, date_trunc('month', observed_at)::DATE AS month_start,
    try_cast(regexp_extract(
        if(bare LIKE '%,%', replace(replace(bare, '.', ''), ',', '.'), bare), '^\d+(\.\d+)?$'
    ) AS DOUBLE) AS price
FROM (SELECT *, regexp_replace(price_text, '[R$\s\v\x85\pZ]', '', 'g') AS bare FROM price_quotes)
WHERE price > 0 AND observed_at IS NOT NULL
