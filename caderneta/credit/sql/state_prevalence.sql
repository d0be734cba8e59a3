-- Shares of borrowers and of money due per quarter and state.
-- uses: payment_states
SELECT quarter_start, payment_state, count(*) AS borrower_count, sum(due_cents)::BIGINT AS due_cents,
    count(*) / sum(count(*)) OVER (PARTITION BY quarter_start) AS borrower_share,
    sum(due_cents) / sum(sum(due_cents)) OVER (PARTITION BY quarter_start) AS due_share
FROM payment_states
GROUP BY quarter_start, payment_state
