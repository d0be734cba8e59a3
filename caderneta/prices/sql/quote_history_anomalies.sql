-- Quotes more than three standard deviations from their eight predecessors.
-- uses: quote_cleanse
SELECT quote_id, municipality_id, item_code, observed_at, price, avg(price) OVER history AS history_mean,
    stddev_samp(price) OVER history AS history_std, (price - history_mean) / nullif(history_std, 0) AS z
FROM quote_cleanse
WINDOW history AS (
    PARTITION BY municipality_id, item_code ORDER BY observed_at, quote_id ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER history = 8 AND min(price) OVER history < max(price) OVER history AND abs(round(z, 6)) > 3
