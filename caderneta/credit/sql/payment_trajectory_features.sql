-- Latest delays, their decaying mean and the streaks of lateness per borrower.
-- uses: due_instalments
WITH numbered AS (
    SELECT borrower_id,
        greatest(0, if(is_paid AND paid_on <= '2025-06-30', paid_on, DATE '2025-06-30') - due_on)::INT AS delay,
        row_number() OVER (PARTITION BY borrower_id ORDER BY due_on, instalment_id) AS n,
        count(*) OVER (PARTITION BY borrower_id) - n AS age
    FROM due_instalments
), streaks AS (
    SELECT *, n - coalesce(max(n) FILTER (delay <= 5) OVER (PARTITION BY borrower_id ORDER BY n), 0) AS streak
    FROM numbered
)
SELECT borrower_id, count(*) AS instalment_count, max(delay) FILTER (age = 0) AS delay_1,
    max(delay) FILTER (age = 1) AS delay_2, max(delay) FILTER (age = 2) AS delay_3,
    sum(delay * 0.7 ^ age) FILTER (age < 12) / sum(0.7 ^ age) FILTER (age < 12) AS delay_ewma,
    max(streak) FILTER (age = 0) AS current_streak, max(streak) AS longest_streak
FROM streaks
GROUP BY borrower_id
