-- Identifier-like tokens of Cookie request headers.
SELECT request_id, 'cookie' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT request_id, string_split(pair, '=') AS kv
      FROM (SELECT request_id, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT request_id, unnest(request_headers) AS h FROM crawl_requests) x
            WHERE lower(h.name) = 'cookie' AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain')
