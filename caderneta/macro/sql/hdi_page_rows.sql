-- The ranking rows of each page. It expects closed, unnested tags and the commonest entities.
WITH pages AS (
    SELECT snapshot_id,
        replace(replace(replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
            '&nbsp;', chr(160)), '&#x27;', ''''), '&amp;', '&') AS page
    FROM source_pages
    WHERE http_status = 200
), page_tables AS (
    SELECT snapshot_id, unnest(found) AS markup, generate_subscripts(found, 1) AS table_no
    FROM (SELECT snapshot_id, regexp_extract_all(page, '(?is)<table\b.*?</table>') AS found FROM pages)
), candidates AS (
    SELECT snapshot_id, table_no, regexp_extract_all(markup, '(?is)<tr\b.*?</tr>') AS found,
        regexp_extract_all(lower(markup), '(?s)<th\b[^>]*>(.*?)</th>', 1) AS headings
    FROM page_tables
    UNION ALL
    SELECT snapshot_id, NULL, regexp_extract_all(
        page,
        '(?i:<td>)[\s\pZ]*\d+[\s\pZ]*º[\s\pZ]*(?i:</td>\s*<td>)[^<]+\([A-Z]{2}\)[\s\pZ]*(?i:</td>)'
        || '(?i:\s*<td>[\s\pZ]*\d+,\d{3}[\s\pZ]*</td>){4}'
    ), []
    FROM pages
), table_rows AS (
    SELECT snapshot_id, table_no, position,
        array_to_string(headings, '|') AS heading,
        list_transform(
            regexp_extract_all(line, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1),
            lambda cell: regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
        ) AS cells,
        array_to_string(cells, ' ') AS joined
    FROM (SELECT *, unnest(found) AS line, generate_subscripts(found, 1) AS position FROM candidates)
), rated AS (
    SELECT *,
        CASE WHEN table_no IS NULL THEN 3
             WHEN regexp_matches(heading, 'ranking[^|]*idhm|idhm[^|]*ranking')
                 OR (heading LIKE '%município%' AND heading LIKE '%idhm%') THEN 1
             WHEN bool_or(
                 len(cells) >= 3 AND regexp_matches(joined, '\d[\s\pZ]*º') AND regexp_matches(joined, '0,\d{3}')
                 AND regexp_matches(joined, '\([A-Z]{2}\)')
             ) OVER (PARTITION BY snapshot_id, table_no) THEN 2 END AS preference
    FROM table_rows
), chosen AS (
    SELECT * FROM rated
    WHERE preference IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY snapshot_id ORDER BY preference, table_no) = 1
)
SELECT snapshot_id, (row_number() OVER (PARTITION BY snapshot_id ORDER BY position))::INT AS row_no,
    cells[1] AS rank_text, cells[2] AS place_text, cells[3] AS overall_text, cells[4] AS income_text,
    cells[5] AS longevity_text, cells[6] AS education_text
FROM chosen
WHERE len(cells) >= 6
