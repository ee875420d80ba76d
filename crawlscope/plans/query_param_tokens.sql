-- Identifier-like query parameters of request URLs.
SELECT request_id, 'query-parameter' AS token_type, regexp_replace(kv[1], '^\?', '') AS token_name, kv[2] AS token_value
FROM (SELECT request_id, string_split(param, '=') AS kv
      FROM (SELECT request_id, unnest(string_split(CASE WHEN strpos(url, '?') > 0 THEN split_part(substr(url, strpos(url, '?')), chr(10), 1) END, '&')) AS param
            FROM crawl_requests) x) y
WHERE length(kv[2]) >= 8
