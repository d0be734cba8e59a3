-- Each scoring call with a valid score and grade, once.
SELECT DISTINCT *, outcome >= 4 AS is_bad, score >= 0.6 AS is_flagged
FROM model_scores
WHERE score BETWEEN 0 AND 1 AND outcome BETWEEN 1 AND 5
