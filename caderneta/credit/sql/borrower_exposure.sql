-- What each borrower still owed on 2025-06-30, in reais.
-- uses: current_instalments
SELECT borrower_id,
    sum(greatest(0, due_cents - if(paid_cents > 0 AND paid_on <= '2025-06-30', paid_cents, 0))) / 100 AS exposure
FROM current_instalments
GROUP BY borrower_id
