-- The sliding counts, precision and recall, as the batch job gives them.
-- uses: sliding_performance_alerts
SELECT * EXCLUDE (auc, alert) FROM sliding_performance_alerts
