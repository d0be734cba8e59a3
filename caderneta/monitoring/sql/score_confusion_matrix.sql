-- Score bands against grades per model.
SELECT model_name, outcome, band, count(*) AS scores,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, outcome) AS share
FROM (
    SELECT DISTINCT score_id, model_name, if(outcome BETWEEN 1 AND 5, outcome, NULL) AS outcome,
        CASE WHEN score > 1 THEN NULL WHEN score >= 0.8 THEN 5 WHEN score >= 0.6 THEN 4 WHEN score >= 0.4 THEN 3
             WHEN score >= 0.2 THEN 2 WHEN score >= 0 THEN 1 END AS band
    FROM model_scores
)
GROUP BY model_name, outcome, band
