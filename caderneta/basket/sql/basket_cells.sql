-- Every cell but the first of each row, from the header down, with its city and its value if plausible.
-- uses: basket_files
WITH raw AS (
    SELECT file_name, ano, row_idx, cells[1] AS label, unnest(cells) AS cell,
        generate_subscripts(cells, 1)::INT - 1 AS col_idx
    FROM basket_files JOIN basket_sheet_rows USING (file_name)
), trimmed AS (
    SELECT *, regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS content,
        try_cast(regexp_extract(content, '^\d+(\.\d+)?$') AS DECIMAL(30, 10)) AS number
    FROM raw
    WHERE col_idx > 0
), headers AS (
    SELECT file_name, min(row_idx) AS header_row
    FROM (
        SELECT file_name, row_idx FROM trimmed WHERE regexp_matches(cell, '\pL') GROUP BY ALL HAVING count(*) >= 10
    )
    GROUP BY file_name
)
SELECT file_name, ano, row_idx, header_row, label, col_idx, cell, content,
    if(number > 0 AND number < 10000, number, NULL) AS cost,
    max(content) FILTER (row_idx = header_row AND length(content) >= 3 AND content NOT LIKE '%Unnamed%')
        OVER (PARTITION BY file_name, col_idx) AS cidade
FROM trimmed JOIN headers USING (file_name)
WHERE row_idx >= header_row
