-- The latest version of each instalment.
SELECT * FROM instalments QUALIFY row_number() OVER (PARTITION BY instalment_id ORDER BY recorded_at DESC) = 1
