-- Open debt over the income left after the local cost of living, on 2025-06-30.
-- uses: borrower_exposure, cost_of_living_index
SELECT borrower_id, municipality_id, if(monthly_income > 0, monthly_income, NULL) AS income,
    coalesce(exposure, 0) AS debt, cost, income - cost AS margin, margin <= 0 AS no_margin,
    debt / if(margin > 0, margin, NULL) AS stress
FROM (
    FROM borrowers WHERE updated_at < '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY borrower_id ORDER BY updated_at DESC) = 1
)
LEFT JOIN borrower_exposure USING (borrower_id)
LEFT JOIN (
    FROM cost_of_living_index WHERE is_complete AND month_start <= '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY month_start DESC) = 1
) USING (municipality_id)
