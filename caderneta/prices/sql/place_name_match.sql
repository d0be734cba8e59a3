-- Each spelling of a place, compared with every municipality of its state.
WITH spellings AS (
    SELECT city_text, uf, count(*) AS quote_rows,
        trim(regexp_replace(upper(strip_accents(city_text)), '[^A-Z0-9]+', ' ', 'g')) AS folded
    FROM price_quotes
    GROUP BY city_text, uf
), nearest AS (
    SELECT spellings.*, municipality_id,
        levenshtein(folded, trim(regexp_replace(upper(strip_accents(city_name)), '[^A-Z0-9]+', ' ', 'g'))) AS edits
    FROM spellings
    LEFT JOIN municipalities ON upper(trim(spellings.uf)) = upper(trim(municipalities.uf)) AND folded != ''
    QUALIFY rank() OVER (PARTITION BY city_text, spellings.uf ORDER BY edits) = 1
)
SELECT city_text, uf, quote_rows,
    CASE WHEN edits IS NULL OR edits > 2 THEN 'none' WHEN count(*) > 1 THEN 'ambiguous'
         WHEN edits = 0 THEN 'exact' ELSE 'fuzzy' END AS match_kind,
    if(edits <= 2, edits, NULL)::INT AS distance,
    if(edits <= 2 AND count(*) = 1, min(municipality_id), NULL) AS municipality_id
FROM nearest
GROUP BY city_text, uf, quote_rows, edits
