-- The first valid ranking row of each municipality.
-- uses: hdi_page_rows
WITH typed AS (
    SELECT snapshot_id, row_no, try_cast(regexp_extract(rank_text, '\d+') AS INT) AS ranking_nacional,
        trim(regexp_replace(place_text, '[\s\pZ]*\([A-Z]{2}\)', '', 'g')) AS place,
        nullif(regexp_extract(place_text, '\(([A-Z]{2})\)', 1), '') AS uf,
        list_transform(
            [overall_text, income_text, longevity_text, education_text],
            lambda cell: try_cast(regexp_extract(replace(cell, ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)
        ) AS indices
    FROM hdi_page_rows
)
SELECT ranking_nacional,
    array_to_string(list_transform(
        range(1, length(place) + 1),
        lambda i: if(i > 1 AND regexp_matches(place[i - 1], '\pL'), lower(place[i]), upper(place[i]))
    ), '') AS municipio,
    uf, indices[1] AS idhm_2010, indices[2] AS idhm_renda_2010, indices[3] AS idhm_longevidade_2010,
    indices[4] AS idhm_educacao_2010,
    CASE WHEN indices[1] >= 0.8 THEN 'Muito Alto' WHEN indices[1] >= 0.7 THEN 'Alto'
         WHEN indices[1] >= 0.6 THEN 'Médio' ELSE 'Baixo' END AS categoria_idh,
    page_url AS url_fonte, fetched_at AS timestamp_coleta, 2010 AS ano_censo
FROM typed JOIN source_pages USING (snapshot_id)
WHERE ranking_nacional > 0 AND list_count(indices) = 4 AND indices[1] BETWEEN 0 AND 1 AND length(place) >= 3
QUALIFY row_number() OVER (PARTITION BY municipio, uf ORDER BY snapshot_id, row_no) = 1
