-- Success and volume of the distinct runs per month.
-- uses: collection_log_ingest
SELECT date_trunc('month', inicio_coleta)::DATE AS month_start, count(*) AS runs,
    count(*) FILTER (falhas > 0) AS failed_runs,
    coalesce(sum(sucessos), 0)::BIGINT AS sucessos, coalesce(sum(falhas), 0)::BIGINT AS falhas,
    sum(tamanho_kb) AS tamanho_kb,
    100.0::DOUBLE * coalesce(sum(sucessos), 0) / nullif(sum(coalesce(sucessos, 0) + coalesce(falhas, 0)), 0)
        AS taxa_sucesso,
    avg(duracao_s) AS duracao_media_s
FROM collection_log_ingest
WHERE inicio_coleta IS NOT NULL AND log_id IN (SELECT min(log_id) FROM collection_logs GROUP BY log_json)
GROUP BY 1
