-- The size of both samples of each input.
-- uses: champion_inputs
SELECT feature, count(*) FILTER (NOT is_current) AS baseline_n, count(*) FILTER (is_current) AS current_n
FROM unnest(['income', 'debt_ratio', 'days_late', 'age']) AS inputs (feature)
LEFT JOIN champion_inputs USING (feature)
GROUP BY feature
