-- The mix of states over the next eight quarters under three scenarios.
-- uses: payment_states, state_transition_matrix, state_transitions_by_regime
WITH RECURSIVE observed AS (
    SELECT 'all' AS scenario, from_state, to_state, probability FROM state_transition_matrix WHERE period_label = 'all'
    UNION ALL
    SELECT regime, from_state, to_state, probability FROM state_transitions_by_regime
), origins AS (
    SELECT scenario, unnest([0, 1, 2, 3, 4, 5]) AS from_state FROM unnest(['all', 'high', 'low']) AS t (scenario)
), matrix AS (
    SELECT scenario, from_state, to_state,
        if(count(probability) OVER (PARTITION BY scenario, from_state) = 0,
            (from_state = to_state)::DOUBLE, coalesce(probability, 0)) AS probability
    FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS to_state FROM origins)
    LEFT JOIN observed USING (scenario, from_state, to_state)
), mix AS (
    SELECT scenario, 0 AS step, from_state AS payment_state, avg((payment_state = from_state)::DOUBLE) AS share
    FROM origins JOIN payment_states ON quarter_start = (SELECT max(quarter_start) FROM payment_states)
    GROUP BY scenario, from_state
    UNION ALL
    SELECT mix.scenario, step + 1, to_state, sum(share * probability)
    FROM mix JOIN matrix ON matrix.scenario = mix.scenario AND from_state = payment_state
    WHERE step < 8
    GROUP BY mix.scenario, step, to_state
)
SELECT * FROM mix
