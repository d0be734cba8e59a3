-- Metrics of each model under each inflation regime.
-- uses: graded_scores, inflation_regimes
WITH ranked AS (
    SELECT model_name, is_bad, is_flagged, coalesce(regime, 'unknown') AS regime,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM graded_scores LEFT JOIN inflation_regimes ON scored_at::DATE BETWEEN starts_on AND ends_on
    WINDOW by_score AS (PARTITION BY model_name, inflation_regimes.regime ORDER BY score)
)
SELECT model_name, regime, count(*) AS scores, avg(is_bad::DOUBLE) AS bad_rate,
    avg(is_bad::DOUBLE) FILTER (is_flagged) AS "precision", avg(is_flagged::DOUBLE) FILTER (is_bad) AS recall,
    (avg(mid_rank) FILTER (is_bad) - avg(mid_rank) FILTER (NOT is_bad)) / count(*) + 0.5 AS auc
FROM ranked
GROUP BY model_name, regime
