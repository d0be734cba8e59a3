-- Transition probabilities under each inflation regime, and their lift over the overall ones.
-- uses: state_moves, state_transition_matrix, inflation_regimes
WITH conditional AS (
    SELECT regime, from_state, to_state, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY regime, from_state) AS probability
    FROM (
        SELECT from_state, to_state, coalesce(regime, 'unknown') AS regime
        FROM state_moves LEFT JOIN inflation_regimes ON next_quarter BETWEEN starts_on AND ends_on
    )
    GROUP BY regime, from_state, to_state
)
SELECT conditional.*, conditional.probability / overall.probability AS lift
FROM conditional JOIN state_transition_matrix AS overall USING (from_state, to_state)
WHERE period_label = 'all'
