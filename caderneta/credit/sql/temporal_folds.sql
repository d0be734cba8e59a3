-- The role of each train example in four expanding and four sliding folds.
-- uses: credit_training_set
SELECT scheme, fold, borrower_id, quarter_start, if(quarter_start = validate_on, 'validate', 'fit') AS fold_role
FROM (
    SELECT *, unnest(['expanding', 'sliding']) AS scheme
    FROM (
        VALUES (1, DATE '2023-10-01'), (2, DATE '2024-01-01'), (3, DATE '2024-04-01'), (4, DATE '2024-07-01')
    ) AS quarters (fold, validate_on)
)
JOIN credit_training_set
    ON quarter_start <= validate_on AND (scheme = 'expanding' OR quarter_start >= validate_on - INTERVAL 18 MONTH)
WHERE split = 'train'
