-- The current instalments on 2025-07-31, and what the last 45 days did to each.
SELECT *,
    CASE WHEN min(recorded_at) OVER (PARTITION BY instalment_id) >= '2025-06-17' THEN 'inserted'
         WHEN recorded_at >= '2025-06-17' THEN 'updated'
         ELSE 'kept' END AS merge_action
FROM instalments
WHERE recorded_at < '2025-08-01'
QUALIFY row_number() OVER (PARTITION BY instalment_id ORDER BY recorded_at DESC) = 1
