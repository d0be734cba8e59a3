-- Every readable month and value of the first series of each result.
-- uses: macro_answers
WITH results AS (
    SELECT *, unnest(json_extract(element, '$.resultados[*]')) AS result FROM macro_answers WHERE feed = 'series'
), entries AS (
    SELECT payload_id, fetched_at,
        coalesce(result ->> '$.classificacoes[0].categoria.nome', 'Brasil') AS localidade,
        coalesce(element ->> 'variavel', 'IPCA') AS variavel,
        coalesce(element ->> 'unidade', '%') AS unidade,
        json_keys(result, '$.series[0].serie') AS periods,
        json_extract_string(result, '$.series[0].serie.*') AS texts
    FROM results
)
SELECT payload_id, fetched_at, periodo, try_strptime(periodo, '%Y%m')::DATE AS data,
    year(data)::INT AS ano, month(data)::INT AS mes, localidade, variavel, unidade,
    try_cast(regexp_extract(replace(content, ',', '.'), '^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+))[\s\pZ]*$', 1) AS DOUBLE)
        AS valor
FROM (SELECT *, unnest(periods) AS periodo, unnest(texts) AS content FROM entries)
WHERE regexp_full_match(periodo, '\d{4}(0[1-9]|1[0-2])') AND valor IS NOT NULL
