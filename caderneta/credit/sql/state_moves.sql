-- Every pair of a borrower's states in consecutive quarters.
-- uses: payment_states
SELECT this.borrower_id, this.quarter_start, later.quarter_start AS next_quarter,
    this.payment_state AS from_state, later.payment_state AS to_state
FROM payment_states AS this
JOIN payment_states AS later
    ON later.borrower_id = this.borrower_id AND later.quarter_start = this.quarter_start + INTERVAL 3 MONTH
