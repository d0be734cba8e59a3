-- The distinct revenue rows of both feeds.
-- uses: macro_answers
SELECT try_cast(element ->> 'ano' AS INT) AS ano, element ->> 'uf' AS uf,
    try_cast(element ->> 'valor_milhoes' AS DOUBLE) AS valor_milhoes,
    NULL::VARCHAR AS territorio, NULL::VARCHAR AS valor_texto, NULL::VARCHAR AS periodo,
    element ->> 'fonte' AS fonte
FROM macro_answers
WHERE feed = 'revenue_records' AND json_type(element) = 'OBJECT'
UNION
SELECT try_cast(regexp_extract(element ->> 5, '^\d{4}$') AS INT), NULL, NULL,
    element ->> 2, element ->> 4, element ->> 5, 'tabela'
FROM macro_answers
WHERE feed = 'revenue_table' AND position > 1 AND json_array_length(element) >= 6
    AND (element ->> 4) NOT IN ('', '...')
