-- Prices from the five nearest quoted municipalities, found by measuring the distance to all of them.
-- uses: price_gap_fill
WITH mapped AS (
    SELECT municipality_id, item_code, month_start, price, imputed_level = 'direct' AS is_donor,
        radians(latitude) AS lat, radians(longitude) AS lon
    FROM price_gap_fill JOIN municipalities USING (municipality_id)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), nearest AS (
    SELECT place.municipality_id, item_code, month_start, donor.price,
        2 * 6371 * asin(sqrt(
            sin((place.lat - donor.lat) / 2) ^ 2
            + cos(place.lat) * cos(donor.lat) * sin((place.lon - donor.lon) / 2) ^ 2
        )) AS km
    FROM mapped AS place JOIN mapped AS donor USING (item_code, month_start)
    WHERE donor.is_donor AND NOT place.is_donor
    QUALIFY row_number() OVER (
        PARTITION BY place.municipality_id, item_code, month_start ORDER BY km, donor.municipality_id
    ) <= 5
)
SELECT municipality_id, item_code, month_start,
    sum(price / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS price,
    count(*)::INT AS donors, min(km) AS nearest_km
FROM nearest
GROUP BY ALL
