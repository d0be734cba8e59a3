-- The defaulted loans with their recovery and the income known before the default.
SELECT loan_id, loans.borrower_id, default_on, default_cents,
    coalesce(list_sum(list_transform(recoveries, lambda it: it.cents)), 0)::BIGINT AS recovered_cents,
    greatest(0, least(1, recovered_cents / default_cents)) AS recovery_rate, 1 - recovery_rate AS lgd,
    contacts, agreement, product_kind, (default_on - purchased_on)::INT AS days_to_default,
    if(monthly_income > 0, monthly_income, NULL) AS income
FROM loans
ASOF LEFT JOIN borrowers ON loans.borrower_id = borrowers.borrower_id AND default_on::TIMESTAMP > updated_at
WHERE default_on IS NOT NULL AND default_cents > 0
