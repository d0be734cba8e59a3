-- Transition counts and probabilities per quarter and overall.
-- uses: state_moves
SELECT period_label, from_state, to_state, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY period_label, from_state) AS probability
FROM (SELECT *, unnest([year(quarter_start) || '-Q' || quarter(quarter_start), 'all']) AS period_label FROM state_moves)
GROUP BY period_label, from_state, to_state
