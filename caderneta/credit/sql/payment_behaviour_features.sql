-- Amounts, partial payments and the trend of the last six delays per borrower.
-- uses: current_instalments
SELECT borrower_id, count(*) AS payments, avg(paid_cents / 100) AS paid_mean,
    stddev_samp(paid_cents) / 100 AS paid_std, paid_std / paid_mean AS paid_cv,
    avg((paid_cents < due_cents)::DOUBLE) AS partial_rate,
    if(count(*) > 1, round(regr_slope(paid_on - due_on, n) FILTER (n > total - 6), 6), NULL) AS delay_trend
FROM (
    SELECT *, row_number() OVER (PARTITION BY borrower_id ORDER BY paid_on, instalment_id) AS n,
        count(*) OVER (PARTITION BY borrower_id) AS total
    FROM current_instalments
    WHERE due_cents > 0 AND paid_cents > 0 AND paid_on <= '2025-06-30'
)
GROUP BY borrower_id
