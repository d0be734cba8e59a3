-- Buying rhythm, relationship age and price against income per loan.
WITH gaps AS (
    SELECT *, (purchased_on - lag(purchased_on) OVER (PARTITION BY borrower_id ORDER BY purchased_on, loan_id))::INT
        AS gap_days
    FROM loans
)
SELECT loan_id, gaps.borrower_id, row_number() OVER history AS purchase_no, gap_days,
    avg(gap_days) OVER history AS mean_gap_days,
    (purchased_on - min(purchased_on) OVER history)::INT AS relationship_days,
    price_cents / 100 / if(monthly_income > 0, monthly_income, NULL) AS impulse_ratio,
    CASE product_kind WHEN 'duravel' THEN true WHEN 'superfluo' THEN false END AS is_durable
FROM gaps
ASOF LEFT JOIN borrowers ON gaps.borrower_id = borrowers.borrower_id AND purchased_on + INTERVAL 1 DAY > updated_at
WINDOW history AS (PARTITION BY gaps.borrower_id ORDER BY purchased_on, loan_id)
