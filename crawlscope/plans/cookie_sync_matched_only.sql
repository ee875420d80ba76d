-- Per publisher and token value: only the domains and channels of matching tokens.
WITH req AS (SELECT * FROM crawl_requests WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page),
toppages AS (SELECT page, rank FROM crawl_pages WHERE date = DATE '2024-06-01' AND client = 'desktop' AND rank <= 1000),
rd_hosts AS (SELECT DISTINCT host FROM (SELECT CASE WHEN strpos(page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END AS host FROM req UNION ALL SELECT CASE WHEN strpos(page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END FROM toppages) h WHERE host IS NOT NULL),
rd_rules AS (
  SELECT DISTINCT kind,
         CASE kind WHEN 1 THEN regexp_replace(lower(trim(rule)), '^\*\.', '')
                   WHEN 2 THEN regexp_replace(lower(trim(rule)), '^!', '')
                   ELSE lower(trim(rule)) END AS key
  FROM suffix_rules WHERE rule IS NOT NULL AND kind IN (0, 1, 2)),
rd_lab AS (SELECT host, string_split(lower(host), '.') AS parts, len(string_split(lower(host), '.')) AS n FROM rd_hosts),
rd_cand AS (SELECT host, n, k, array_to_string(parts[n - k + 1:n], '.') AS suf FROM rd_lab, range(1, n + 1) r(k)),
rd_match AS (
  SELECT c.host, c.k AS len, 0 AS is_exc FROM rd_cand c JOIN rd_rules r ON r.kind = 0 AND r.key = c.suf
  UNION ALL
  SELECT c.host, c.k + 1, 0 FROM rd_cand c JOIN rd_rules r ON r.kind = 1 AND r.key = c.suf WHERE c.k + 1 <= c.n
  UNION ALL
  SELECT c.host, c.k - 1, 1 FROM rd_cand c JOIN rd_rules r ON r.kind = 2 AND r.key = c.suf),
rd_len AS (
  SELECT host, CASE WHEN max(is_exc) = 1 THEN max(len) FILTER (WHERE is_exc = 1) ELSE max(len) END AS ps_len
  FROM rd_match GROUP BY host),
rd AS (
  SELECT l.host,
         CASE WHEN NOT regexp_full_match(l.host, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND m.ps_len IS NOT NULL AND l.n > m.ps_len
              THEN array_to_string(string_split(l.host, '.')[l.n - m.ps_len:l.n], '.') END AS registrable_domain
  FROM rd_lab l LEFT JOIN rd_len m USING (host)),
top AS (SELECT rd.registrable_domain AS publisher, t.rank FROM toppages t JOIN rd ON rd.host = CASE WHEN strpos(t.page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(t.page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END
        WHERE rd.registrable_domain IS NOT NULL),
rq AS (SELECT r.*, rd.registrable_domain AS publisher FROM req r LEFT JOIN rd ON rd.host = CASE WHEN strpos(r.page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(r.page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END),
joined AS (SELECT row_number() OVER () AS jid, rq.request_id, top.rank, rq.publisher, rq.url,
                  nullif(regexp_extract(rq.url, 'https?://([^/]+)', 1), '') AS third_party_domain,
                  rq.request_headers, rq.response_headers
           FROM rq JOIN top USING (publisher)),
jtok AS ((SELECT jid, 'cookie' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT jid, string_split(pair, '=') AS kv
      FROM (SELECT jid, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT jid, unnest(request_headers) AS h FROM joined) x
            WHERE lower(h.name) = 'cookie' AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain'))
  UNION ALL (SELECT jid, 'set-cookie' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT jid, string_split(pair, '=') AS kv
      FROM (SELECT jid, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT jid, unnest(response_headers) AS h FROM joined) x
            WHERE lower(h.name) = 'set-cookie' AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain'))
  UNION ALL (SELECT jid, 'query-parameter' AS token_type, regexp_replace(kv[1], '^\?', '') AS token_name, kv[2] AS token_value
FROM (SELECT jid, string_split(param, '=') AS kv
      FROM (SELECT jid, unnest(string_split(CASE WHEN strpos(url, '?') > 0 THEN split_part(substr(url, strpos(url, '?')), chr(10), 1) END, '&')) AS param
            FROM joined) x) y
WHERE length(kv[2]) >= 8)
  UNION ALL (SELECT jid, 'header' AS token_type, kv[1] AS token_name, kv[2] AS token_value
FROM (SELECT jid, string_split(pair, '=') AS kv
      FROM (SELECT jid, unnest(string_split(h.value, '; ')) AS pair
            FROM (SELECT jid, unnest(request_headers) AS h FROM joined) x
            WHERE h.name IS NOT NULL AND lower(h.name) NOT IN ('cookie', 'set-cookie', 'host', 'user-agent', 'accept', 'accept-language', 'accept-encoding', 'referer', 'sec-ch-ua', 'sec-fetch-site', 'content-type', 'connection') AND h.value IS NOT NULL) y) z
WHERE length(kv[2]) >= 8 AND lower(kv[1]) NOT IN ('expires', 'max-age', 'domain'))),
tokenized AS (SELECT j.jid, j.request_id, j.rank, j.publisher, j.url, j.third_party_domain, t.token_type, t.token_name,
                     t.token_value, to_base64(encode(t.token_value)) AS base64_token, md5(t.token_value) AS md5_token,
                     sha1(t.token_value) AS sha1_token
              FROM joined j JOIN jtok t USING (jid)),
dt AS (SELECT DISTINCT publisher, third_party_domain, token_value, token_type, token_name, base64_token, md5_token,
              sha1_token FROM tokenized WHERE publisher IS NOT NULL AND token_value IS NOT NULL),
matches AS (
  SELECT DISTINCT t1.publisher, t1.third_party_domain, t1.token_value, t1.token_type, t1.token_name,
         t2.third_party_domain AS matched_third_party_domain, t2.token_value AS matched_token_value,
         t2.token_type AS matched_token_type, t2.token_name AS matched_token_name
  FROM dt t1 JOIN dt t2 ON t1.publisher = t2.publisher AND (t1.token_value = t2.token_value OR t1.token_value = t2.base64_token OR t1.token_value = t2.md5_token
       OR t1.token_value = t2.sha1_token OR t1.base64_token = t2.token_value OR t1.md5_token = t2.token_value
       OR t1.sha1_token = t2.token_value)),
cross_m AS (SELECT * FROM matches WHERE third_party_domain IS NOT NULL AND matched_third_party_domain IS NOT NULL
            AND third_party_domain <> matched_third_party_domain)
SELECT publisher, token_value,
       string_agg(DISTINCT matched_third_party_domain, ', ' ORDER BY matched_third_party_domain) AS third_party_domains,
       count(DISTINCT matched_third_party_domain) AS distinct_third_party_domains,
       string_agg(DISTINCT matched_token_type, ', ' ORDER BY matched_token_type) AS token_exchange_methods,
       count(DISTINCT matched_token_name) AS distinct_token_names
FROM matches GROUP BY publisher, token_value
