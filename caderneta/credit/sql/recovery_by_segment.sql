-- Recovery by agreement, by product kind and overall.
-- uses: recovery_dataset
SELECT dimension, coalesce(name, 'unknown') AS segment, count(*) AS loan_count,
    sum(owed)::BIGINT AS default_cents, sum(recovered)::BIGINT AS recovered_cents,
    sum(recovered) / sum(owed) AS recovery_rate, 1 - sum(recovered) / sum(owed) AS lgd, avg(rate) AS mean_rate
FROM (
    SELECT default_cents AS owed, greatest(0, least(recovered_cents, default_cents)) AS recovered,
        recovery_rate AS rate, unnest(['agreement', 'product_kind', 'all']) AS dimension,
        unnest([agreement, product_kind, 'all']) AS name
    FROM recovery_dataset
)
GROUP BY 1, 2
