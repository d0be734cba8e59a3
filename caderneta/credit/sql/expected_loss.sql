-- Default probability times loss given default times exposure, for the borrowers of 2025's second quarter.
-- uses: payment_states, state_moves, recovery_by_segment, borrower_exposure
SELECT borrower_id, payment_state, default_probability, lgd, exposure,
    default_probability * lgd * exposure AS expected_loss
FROM payment_states
JOIN borrower_exposure USING (borrower_id)
LEFT JOIN (
    SELECT from_state, avg((to_state >= 4)::DOUBLE) AS default_probability FROM state_moves GROUP BY from_state
) ON from_state = payment_state
LEFT JOIN recovery_by_segment ON dimension = 'all'
WHERE quarter_start = '2025-04-01'
