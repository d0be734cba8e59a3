-- Monthly mean prices before and after counting the quotes that arrived once their month was closed.
-- uses: priced_quotes
SELECT item_code, month_start, count(*) FILTER (NOT is_late) AS on_time_quotes,
    count(*) FILTER (is_late) AS late_quotes, avg(price) FILTER (NOT is_late) AS mean_before,
    avg(price) AS mean_after, bool_or(bool_or(is_late)) OVER (PARTITION BY month_start) AS month_rewritten
FROM (SELECT DISTINCT *, observed_at < '2025-07-01' AND received_at >= '2025-07-01' AS is_late FROM priced_quotes)
GROUP BY item_code, month_start
