-- Metrics and alerts of each model in 30-day windows.
-- uses: graded_scores
WITH ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM (SELECT *, scored_at::DATE - unnest(range(30))::INT AS window_start FROM graded_scores)
    WINDOW by_score AS (PARTITION BY model_name, window_start ORDER BY score)
), windows AS (
    SELECT model_name, window_start, count(*) AS scores, count(*) FILTER (is_bad) AS bads,
        count(*) FILTER (is_flagged) AS flagged, count(*) FILTER (is_bad AND is_flagged) AS hits,
        hits / nullif(flagged, 0) AS "precision", hits / nullif(bads, 0) AS recall,
        (sum(mid_rank) FILTER (is_bad) - bads * (bads + 1) / 2) / nullif(bads * (scores - bads), 0) AS auc
    FROM ranked
    GROUP BY model_name, window_start
)
SELECT *, coalesce(auc < 0.85 OR "precision" < 0.6 OR recall < 0.6, false) AS alert FROM windows
