-- Approval and error rates per model, by sex and by region.
-- uses: graded_scores
WITH calls AS (
    SELECT model_name, is_bad, is_flagged, unnest(['sex', 'region']) AS dimension,
        unnest([coalesce(sex, 'unknown'), coalesce(region_name, 'unknown')]) AS segment
    FROM graded_scores
    ASOF LEFT JOIN borrowers ON graded_scores.borrower_id = borrowers.borrower_id AND scored_at >= updated_at
    LEFT JOIN municipalities USING (municipality_id)
), segments AS (
    SELECT model_name, dimension, segment, count(*) AS scores, avg((NOT is_flagged)::DOUBLE) AS approval_rate,
        avg(is_bad::DOUBLE) FILTER (is_flagged) AS "precision", avg(is_flagged::DOUBLE) FILTER (is_bad) AS recall,
        avg(is_flagged::DOUBLE) FILTER (NOT is_bad) AS false_alarm_rate
    FROM calls
    GROUP BY ALL
)
SELECT *, approval_rate / nullif(max(approval_rate) OVER (PARTITION BY model_name, dimension), 0) AS approval_ratio
FROM segments
