-- Repeated rows and repeated keys of the customer table.
WITH sizes AS (
    SELECT 'whole_row' AS scope, n FROM (SELECT *, count(*) AS n FROM borrowers GROUP BY ALL)
    UNION ALL
    SELECT 'borrower_id', count(*) FROM borrowers GROUP BY borrower_id
)
SELECT scope, coalesce(sum(n), 0)::BIGINT AS registros, count(n) AS distintos, registros - distintos AS duplicados,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS linhas_envolvidas, coalesce(max(n), 0) AS maior_grupo,
    100.0::DOUBLE * duplicados / nullif(registros, 0) AS pct_duplicados
FROM (VALUES ('whole_row'), ('borrower_id')) AS scopes (scope) LEFT JOIN sizes USING (scope)
GROUP BY scope
