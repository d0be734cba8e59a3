-- One row per well-formed run log.
WITH parsed AS (
    SELECT log_id, unnest(from_json(log, '{
        "total_periodos": "INT", "sucessos": "INT", "falhas": "INT",
        "inicio_coleta": "TIMESTAMP", "fim_coleta": "TIMESTAMP",
        "arquivos_coletados": [{"ano": "INT", "tamanho_kb": "DOUBLE"}], "erros": ["JSON"]}'))
    FROM (SELECT log_id, try_cast(log_json AS JSON) AS log FROM collection_logs)
    WHERE json_type(log) = 'OBJECT'
), counted AS (
    SELECT * REPLACE (coalesce(len(erros), 0)::INT AS erros), coalesce(len(arquivos_coletados), 0)::INT AS arquivos
    FROM parsed
)
SELECT log_id, total_periodos, sucessos, falhas, inicio_coleta, fim_coleta,
    (epoch_us(fim_coleta) - epoch_us(inicio_coleta)) / 1e6 AS duracao_s,
    100.0::DOUBLE * sucessos / nullif(total_periodos, 0) AS taxa_sucesso,
    arquivos, erros,
    coalesce(list_sum(list_transform(arquivos_coletados, lambda it: it.tamanho_kb)), 0) AS tamanho_kb,
    coalesce(list_unique(list_transform(arquivos_coletados, lambda it: it.ano)), 0)::INT AS anos,
    coalesce(sucessos = arquivos AND falhas = erros AND sucessos + falhas = total_periodos, false) AS consistente
FROM counted
