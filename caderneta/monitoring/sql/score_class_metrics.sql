-- Precision, recall and F1 per model and band.
-- uses: score_confusion_matrix
SELECT model_name, class AS band, sum(if(outcome = class, scores, 0))::BIGINT AS actual,
    sum(if(guess = class, scores, 0))::BIGINT AS predicted,
    sum(if(outcome = class AND guess = class, scores, 0))::BIGINT AS hits,
    hits / nullif(predicted, 0) AS "precision", hits / nullif(actual, 0) AS recall,
    2 * hits / nullif(actual + predicted, 0) AS f1
FROM (SELECT *, band AS guess, unnest([1, 2, 3, 4, 5]) AS class FROM score_confusion_matrix)
WHERE outcome IS NOT NULL AND guess IS NOT NULL
GROUP BY model_name, class
