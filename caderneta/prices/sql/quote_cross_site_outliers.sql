-- Sites more than a quarter away from the median over sites.
-- uses: quote_cleanse
SELECT *, median(site_price) OVER market AS consensus, (count(*) OVER market)::INT AS sites,
    site_price / consensus - 1 AS deviation
FROM (
    SELECT municipality_id, item_code, month_start, site, median(price) AS site_price FROM quote_cleanse GROUP BY ALL
)
WINDOW market AS (PARTITION BY municipality_id, item_code, month_start)
QUALIFY sites >= 3 AND abs(round(deviation, 9)) > 0.25
