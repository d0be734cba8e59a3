-- The two-sample Kolmogorov-Smirnov test of each input.
-- uses: champion_inputs, champion_sample_sizes
WITH gaps AS (
    SELECT feature, abs(
        count(*) FILTER (NOT is_current) OVER up_to / nullif(baseline_n, 0)
        - count(*) FILTER (is_current) OVER up_to / nullif(current_n, 0)
    ) AS gap
    FROM champion_inputs JOIN champion_sample_sizes USING (feature)
    WINDOW up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, baseline_n, current_n, max(gap) AS ks,
    1.358 * sqrt(1 / nullif(baseline_n, 0) + 1 / nullif(current_n, 0)) AS critical,
    coalesce(ks > critical, false) AS drifted
FROM champion_sample_sizes LEFT JOIN gaps USING (feature)
GROUP BY feature, baseline_n, current_n
