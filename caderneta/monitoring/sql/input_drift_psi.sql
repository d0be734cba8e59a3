-- The population stability index of each input over the baseline's deciles.
-- uses: champion_inputs, champion_sample_sizes
WITH deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[ceil(k * len(sorted) / 10)::BIGINT]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM champion_inputs WHERE NOT is_current GROUP BY 1)
), bins AS (
    SELECT feature,
        greatest(count(*) FILTER (NOT is_current) / baseline_n, 0.0001) AS b,
        greatest(count(*) FILTER (is_current) / current_n, 0.0001) AS c
    FROM champion_inputs JOIN deciles USING (feature) JOIN champion_sample_sizes USING (feature)
    WHERE current_n > 0
    GROUP BY feature, baseline_n, current_n, len(list_filter(edges, lambda edge: edge < value))
)
SELECT feature, baseline_n, current_n, sum((c - b) * ln(c / b)) AS psi, coalesce(psi > 0.15, false) AS drifted
FROM champion_sample_sizes LEFT JOIN bins USING (feature)
GROUP BY feature, baseline_n, current_n
