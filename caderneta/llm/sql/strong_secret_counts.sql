-- The numbers of strong findings that secret_findings reports per document.
SELECT doc_id,
    len([it FOR it IN regexp_extract_all(
        body, '(?i:(password|passwd|secret|token|api_?key))["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
    ) IF length(it) >= 6]) AS n_assign,
    len([it FOR it IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(it) >= 20]) AS n_access,
    len([it FOR it IN regexp_extract_all(body, '[0-9a-f]+') IF length(it) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
