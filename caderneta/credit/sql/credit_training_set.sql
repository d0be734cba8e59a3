-- Features as of each quarter's end, labelled with the next quarter's state.
-- uses: due_instalments, state_moves
WITH seen AS (
    SELECT *, last_day(quarter_start + INTERVAL 2 MONTH) AS cutoff, is_paid AND paid_on <= cutoff AS settled
    FROM due_instalments
), quarters AS (
    SELECT borrower_id, quarter_start, cutoff, to_state AS label, count(*) AS instalment_count,
        sum(due_cents) / 100 AS due_reais, sum(if(settled, paid_cents, 0)) / sum(due_cents) AS paid_share,
        avg((NOT settled)::DOUBLE) AS unpaid_share,
        avg(greatest(0, if(settled, paid_on, cutoff) - due_on)) AS late_mean
    FROM seen JOIN state_moves USING (borrower_id, quarter_start)
    WHERE to_state > 0
    GROUP BY ALL
)
SELECT quarters.* EXCLUDE (cutoff, label), if(monthly_income > 0, monthly_income, NULL) AS income, dependants,
    (year(cutoff) - year(birth_date))::INT AS age, due_reais / income AS burden, label,
    if(quarter_start >= '2024-10-01', 'test', 'train') AS split
FROM quarters
ASOF LEFT JOIN borrowers ON quarters.borrower_id = borrowers.borrower_id AND cutoff + INTERVAL 1 DAY > updated_at
