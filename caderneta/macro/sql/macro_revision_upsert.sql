-- The current value of each variable, place and month.
-- uses: macro_series_ingest
SELECT variavel, localidade, data, valor, payload_id, fetched_at,
    min(fetched_at) OVER (PARTITION BY variavel, localidade, data) AS first_fetched_at
FROM macro_series_ingest
QUALIFY row_number() OVER (
    PARTITION BY variavel, localidade, data ORDER BY fetched_at DESC, payload_id DESC, valor DESC
) = 1
