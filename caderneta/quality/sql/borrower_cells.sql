-- Every cell of the customer table as text, with the type of its column.
SELECT coluna, valor,
    CASE WHEN coluna IN ('borrower_id', 'municipality_id', 'monthly_income', 'dependants') THEN 'numerica'
         WHEN coluna IN ('updated_at', 'signed_up_on', 'birth_date') THEN 'data'
         ELSE 'texto' END AS tipo
FROM (
    SELECT COLUMNS(* EXCLUDE updated_at)::VARCHAR, strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS updated_at
    FROM borrowers
) UNPIVOT INCLUDE NULLS (valor FOR coluna IN (COLUMNS(*)))
