-- Financial stress at the end of every quarter since a borrower's first purchase, from the quotes at hand.
-- uses: cost_of_living_index
SELECT owed.borrower_id, quarter_start, record.municipality_id,
    if(monthly_income > 0, monthly_income, NULL) AS income, debt, cost, income - cost AS margin,
    margin <= 0 AS no_margin, debt / if(margin > 0, margin, NULL) AS stress
FROM (
    SELECT borrower_id, quarter_start, any_value(next_quarter) AS next_quarter,
        sum(greatest(due_cents - if(paid_cents > 0 AND paid_on < next_quarter AND on_record, paid_cents, 0), 0))
            / 100 AS debt
    FROM (
        -- The last version on record by the quarter's end, or else the schedule of the first.
        SELECT DISTINCT ON (instalment_id, quarter_start) *, quarter_start + INTERVAL 3 MONTH AS next_quarter,
            recorded_at < next_quarter AS on_record
        FROM (
            SELECT instalments.*,
                unnest(range(date_trunc('quarter', purchased_on), DATE '2025-07-01', INTERVAL 3 MONTH))::DATE
                    AS quarter_start
            FROM instalments JOIN loans USING (loan_id)
            WHERE instalment_id IN (SELECT instalment_id FROM instalments WHERE due_cents > 0)
        )
        ORDER BY if(on_record, recorded_at, NULL) DESC NULLS LAST, recorded_at
    )
    GROUP BY borrower_id, quarter_start
) AS owed
ASOF LEFT JOIN borrowers AS record ON owed.borrower_id = record.borrower_id AND next_quarter > updated_at
ASOF LEFT JOIN (FROM cost_of_living_index WHERE is_complete) AS costs
    ON record.municipality_id = costs.municipality_id AND next_quarter > month_start
