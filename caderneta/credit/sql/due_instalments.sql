-- The current instalments with a positive amount that were due by 2025-06-30.
-- uses: current_instalments
SELECT *, date_trunc('quarter', due_on)::DATE AS quarter_start,
    coalesce(paid_on IS NOT NULL AND paid_cents > 0, false) AS is_paid
FROM current_instalments
WHERE due_cents > 0 AND due_on <= '2025-06-30'
