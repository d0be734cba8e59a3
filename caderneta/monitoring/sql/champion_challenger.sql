-- Both models' AUC on the loans that both scored in the first half of 2025.
-- uses: graded_scores
WITH firsts AS (
    FROM graded_scores
    WHERE scored_at::DATE BETWEEN '2025-01-01' AND '2025-06-30'
    QUALIFY row_number() OVER (PARTITION BY loan_id, model_name ORDER BY scored_at, score_id) = 1
), ranked AS (
    SELECT champion.is_bad,
        (rank() OVER by_champion + count(*) OVER by_champion) / 2 AS champion_rank,
        (rank() OVER by_challenger + count(*) OVER by_challenger) / 2 AS challenger_rank
    FROM firsts AS champion JOIN firsts AS challenger USING (loan_id)
    WHERE champion.model_name = 'champion' AND challenger.model_name = 'challenger'
    WINDOW by_champion AS (ORDER BY champion.score), by_challenger AS (ORDER BY challenger.score)
)
SELECT count(*) AS loan_count, count(*) FILTER (is_bad) AS bads,
    (avg(champion_rank) FILTER (is_bad) - (bads + 1) / 2) / nullif(loan_count - bads, 0) AS champion_auc,
    (avg(challenger_rank) FILTER (is_bad) - (bads + 1) / 2) / nullif(loan_count - bads, 0) AS challenger_auc,
    if(challenger_auc - champion_auc > 0.01, 'promote', 'keep') AS decision
FROM ranked
