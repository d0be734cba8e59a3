-- Every fuel sheet with its kind, week, header row, outcome and number of data rows.
WITH named AS (
    SELECT *,
        CASE WHEN file_name ILIKE '%resumo%' THEN 'resumo'
             WHEN file_name ILIKE '%revenda%' THEN 'revendas'
             ELSE 'outro' END AS tipo_dados,
        regexp_extract(file_name, '\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d') AS period,
        list_transform(cells, lambda cell: lower(cell)) AS lowered
    FROM fuel_sheet_rows
), files AS (
    SELECT file_name, tipo_dados,
        try_cast(period[1:10] AS DATE) AS first_day,
        try_cast(period[12:21] AS DATE) AS last_day,
        min(row_idx) FILTER (
            (tipo_dados != 'outro' AND list_has_any(lowered, ['região', 'estado', 'uf']))
            OR (tipo_dados = 'revendas' AND list_has_any(lowered, ['município', 'revenda', 'posto']))
        ) AS header_row
    FROM named
    GROUP BY ALL
), judged AS (
    SELECT file_name, tipo_dados,
        if(last_day IS NULL, NULL, first_day) AS data_inicio,
        if(first_day IS NULL, NULL, last_day) AS data_fim,
        header_row,
        CASE WHEN tipo_dados = 'outro' THEN 'unknown_type'
             WHEN data_inicio IS NULL THEN 'no_period'
             WHEN header_row IS NULL THEN 'no_header'
             ELSE 'accepted' END AS outcome
    FROM files
)
SELECT judged.*,
    count(*) FILTER (outcome = 'accepted' AND row_idx > header_row AND list_count(cells) > 0) AS data_rows
FROM judged JOIN fuel_sheet_rows USING (file_name)
GROUP BY ALL
