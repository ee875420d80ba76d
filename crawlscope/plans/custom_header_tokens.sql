-- Identifier-like tokens of non-standard request headers.
SELECT request_id, 'header' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT request_id, string_split(pair, '=') AS kv
      FROM (SELECT request_id, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT request_id, unnest(request_headers) AS h FROM crawl_requests) x
            WHERE h.name IS NOT NULL AND lower(h.name) NOT IN ('cookie', 'set-cookie', 'host', 'user-agent', 'accept', 'accept-language', 'accept-encoding', 'referer', 'sec-ch-ua', 'sec-fetch-site', 'content-type', 'connection') AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain')
