-- The newest state inflation and unemployment known before each purchase.
-- uses: macro_series_ingest
WITH placed AS (
    SELECT loan_id, purchased_on, state_name
    FROM loans
    ASOF LEFT JOIN borrowers ON loans.borrower_id = borrowers.borrower_id AND purchased_on::TIMESTAMP > updated_at
    LEFT JOIN municipalities USING (municipality_id)
), known AS (
    SELECT loan_id, state_name,
        max(struct_pack(data, fetched_at, payload_id, valor)) FILTER (variavel = 'IPCA') AS prices,
        max(struct_pack(data, fetched_at, payload_id, valor)) FILTER (variavel = 'Desemprego') AS jobs
    FROM placed LEFT JOIN macro_series_ingest ON localidade = state_name AND fetched_at < purchased_on
    GROUP BY loan_id, state_name
)
SELECT loan_id, state_name, prices.valor AS inflacao, prices.data AS inflacao_month, jobs.valor AS desemprego,
    jobs.data AS desemprego_month
FROM known
