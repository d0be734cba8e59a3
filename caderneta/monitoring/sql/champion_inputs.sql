-- Every non-null input of the champion's calls in the baseline and the current period.
SELECT * FROM (
    SELECT scored_at >= '2025-01-01' AS is_current,
        unnest(['income', 'debt_ratio', 'days_late', 'age']) AS feature,
        unnest([inputs.income, inputs.debt_ratio, inputs.days_late, inputs.age]) AS value
    FROM (SELECT DISTINCT * FROM model_scores)
    WHERE model_name = 'champion' AND scored_at::DATE BETWEEN '2023-07-01' AND '2025-06-30'
)
WHERE value IS NOT NULL
