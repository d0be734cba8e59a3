-- Each served page's sequence of tag names, against that of the fetch before.
WITH tagged AS (
    SELECT snapshot_id, page_url, fetched_at,
        regexp_extract_all(lower(regexp_replace(html, '(?s)<!--.*?-->', '', 'g')), '<([a-z][^\s/>]*)', 1) AS tags
    FROM source_pages
    WHERE http_status = 200 AND html IS NOT NULL
), layouts AS (
    SELECT * EXCLUDE tags,
        coalesce(array_to_string(list_filter(tags, lambda tag, i: list_position(tags, tag) = i), '>'), '') AS layout
    FROM tagged
)
SELECT *, lag(snapshot_id) OVER fetches AS previous_snapshot_id,
    coalesce(lag(layout) OVER fetches != layout, false) AS changed
FROM layouts
WINDOW fetches AS (PARTITION BY page_url ORDER BY fetched_at, snapshot_id)
