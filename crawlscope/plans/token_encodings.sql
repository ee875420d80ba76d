-- Base64, MD5 and SHA-1 forms of every distinct token value.
WITH t AS ((SELECT request_id, 'cookie' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT request_id, string_split(pair, '=') AS kv
      FROM (SELECT request_id, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT request_id, unnest(request_headers) AS h FROM crawl_requests) x
            WHERE lower(h.name) = 'cookie' AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain'))
UNION ALL (SELECT request_id, 'set-cookie' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT request_id, string_split(pair, '=') AS kv
      FROM (SELECT request_id, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT request_id, unnest(response_headers) AS h FROM crawl_requests) x
            WHERE lower(h.name) = 'set-cookie' AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain'))
UNION ALL (SELECT request_id, 'query-parameter' AS token_type, regexp_replace(kv[1], '^\?', '') AS token_name, kv[2] AS token_value
FROM (SELECT request_id, string_split(param, '=') AS kv
      FROM (SELECT request_id, unnest(string_split(CASE WHEN strpos(url, '?') > 0 THEN split_part(substr(url, strpos(url, '?')), chr(10), 1) END, '&')) AS param
            FROM crawl_requests) x) y
WHERE length(kv[2]) >= 8)
UNION ALL (SELECT request_id, 'header' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT request_id, string_split(pair, '=') AS kv
      FROM (SELECT request_id, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT request_id, unnest(request_headers) AS h FROM crawl_requests) x
            WHERE h.name IS NOT NULL AND lower(h.name) NOT IN ('cookie', 'set-cookie', 'host', 'user-agent', 'accept', 'accept-language', 'accept-encoding', 'referer', 'sec-ch-ua', 'sec-fetch-site', 'content-type', 'connection') AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain')))
SELECT token_value, to_base64(encode(token_value)) AS base64_token, md5(token_value) AS md5_token, sha1(token_value) AS sha1_token
FROM (SELECT DISTINCT token_value FROM t WHERE token_value IS NOT NULL) v
