-- AUC per model and month, by the rank-sum formula with mid-ranks.
-- uses: graded_scores
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM (SELECT *, unnest([strftime(scored_at, '%Y-%m'), 'all']) AS period_label FROM graded_scores)
    WINDOW by_score AS (PARTITION BY model_name, period_label ORDER BY score)
)
SELECT model_name, period_label, count(*) FILTER (is_bad) AS bads, count(*) - bads AS goods,
    (sum(mid_rank) FILTER (is_bad) - bads * (bads + 1) / 2) / nullif(bads * goods, 0) AS auc
FROM ranked
GROUP BY model_name, period_label
