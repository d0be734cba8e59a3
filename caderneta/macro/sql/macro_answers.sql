-- The elements of every stored answer that is a well-formed JSON array.
SELECT payload_id, feed, fetched_at, unnest(elements) AS element, generate_subscripts(elements, 1) AS position
FROM (SELECT *, json_extract(try_cast(payload AS JSON), '$[*]') AS elements FROM macro_payloads)
