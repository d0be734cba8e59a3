-- The accepted fuel sheets with their cleaned header names.
-- uses: fuel_sheet_audit
SELECT audit.*,
    list_transform(cells, lambda cell: regexp_replace(
        regexp_replace(coalesce(cell, ''), '[\s\v\x85\pZ]+', ' ', 'g'), '^[^a-zA-Z0-9]+|[^a-zA-Z0-9]+$', '', 'g'
    )) AS names
FROM fuel_sheet_audit AS audit
JOIN fuel_sheet_rows AS sheet ON sheet.file_name = audit.file_name AND row_idx = header_row
WHERE outcome = 'accepted'
