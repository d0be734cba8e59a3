-- The survey and year that each well-named basket file belongs to.
SELECT DISTINCT file_name, split_part(file_name, '_', 3) AS survey,
    try_cast(split_part(file_name, '_', 4) AS INT) AS ano
FROM basket_sheet_rows
WHERE regexp_matches(file_name, '^cesta_basica_[^_]+_\d{4}_')
