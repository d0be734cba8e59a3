-- The payment state of each borrower and quarter.
-- uses: due_instalments
WITH abandoned AS (
    SELECT loan_id
    FROM due_instalments
    GROUP BY loan_id
    HAVING list_sort(list(DISTINCT instalment_no) FILTER (is_paid)) IN ([1], [1, 2], [1, 2, 3])
        AND count(*) FILTER (NOT is_paid) >= 2
), quarters AS (
    SELECT borrower_id, quarter_start, count(*) AS instalment_count, sum(due_cents)::BIGINT AS due_cents,
        sum(if(is_paid, paid_cents, 0))::BIGINT AS paid_cents,
        bool_or(NOT is_paid AND loan_id IN (FROM abandoned)) AS abandons,
        count(*) FILTER (is_paid AND paid_on - due_on BETWEEN 6 AND 30) AS late,
        count(*) FILTER (is_paid AND paid_on - due_on <= 5) AS punctual
    FROM due_instalments
    GROUP BY borrower_id, quarter_start
)
SELECT borrower_id, quarter_start, instalment_count, due_cents, paid_cents,
    CASE WHEN abandons THEN 3
         WHEN paid_cents < 0.3 * due_cents THEN 5
         WHEN paid_cents <= 0.7 * due_cents THEN 4
         WHEN late > 0.7 * instalment_count THEN 2
         WHEN punctual >= 0.9 * instalment_count THEN 1
         ELSE 0 END AS payment_state
FROM quarters
