-- Age and history of every site and item on 2025-07-31.
SELECT site, item_code, max(seen_on) AS last_observed_on, (DATE '2025-07-31' - last_observed_on)::INT AS age_days,
    CASE WHEN item_code IN ('gasolina', 'gasolina_aditivada', 'etanol', 'diesel_s10') THEN 7
         WHEN item_code IN ('energia', 'agua', 'glp') THEN 31
         ELSE 15 END AS cadence_days,
    age_days IS NULL OR age_days > cadence_days AS is_stale,
    count(DISTINCT date_trunc('month', seen_on))::INT AS months_covered, months_covered >= 24 AS has_history
FROM (
    SELECT *, if(observed_at < '2025-08-01' AND received_at < '2025-08-01', observed_at::DATE, NULL) AS seen_on
    FROM price_quotes
)
GROUP BY site, item_code
