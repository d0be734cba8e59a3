-- A price for every municipality, quoted item and month, falling back on state and region.
-- uses: quote_cleanse
WITH direct AS (
    SELECT municipality_id, item_code, month_start, median(price) AS own FROM quote_cleanse GROUP BY ALL
), grid AS (
    SELECT item_code, month_start, unnest((SELECT list(municipality_id) FROM municipalities)) AS municipality_id
    FROM (SELECT DISTINCT item_code, month_start FROM direct)
)
SELECT municipality_id, item_code, month_start,
    coalesce(own, avg(own) OVER in_state, avg(own) OVER in_region) AS price,
    CASE WHEN own IS NOT NULL THEN 'direct' WHEN count(own) OVER in_state > 0 THEN 'state'
         WHEN count(own) OVER in_region > 0 THEN 'region' ELSE 'none' END AS imputed_level,
    CASE imputed_level WHEN 'direct' THEN 1 WHEN 'state' THEN count(own) OVER in_state
         ELSE count(own) OVER in_region END::INT AS donors
FROM grid
JOIN municipalities USING (municipality_id)
LEFT JOIN direct USING (municipality_id, item_code, month_start)
WINDOW in_state AS (PARTITION BY item_code, month_start, uf),
    in_region AS (PARTITION BY item_code, month_start, region_name)
