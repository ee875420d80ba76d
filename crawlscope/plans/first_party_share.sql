-- Per publisher: share of snapshot requests to its own registrable domain.
WITH req AS (SELECT * FROM crawl_requests WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page),
rd_hosts AS (SELECT DISTINCT host FROM (SELECT CASE WHEN strpos(page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END AS host FROM req UNION ALL SELECT CASE WHEN strpos(url, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(url, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END FROM req) h WHERE host IS NOT NULL),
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
x AS (SELECT r.request_id, p.registrable_domain AS publisher, u.registrable_domain AS target
      FROM req r LEFT JOIN rd p ON p.host = CASE WHEN strpos(r.page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(r.page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END LEFT JOIN rd u ON u.host = CASE WHEN strpos(r.url, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(r.url, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END)
SELECT publisher, count(DISTINCT request_id) AS requests,
       count(DISTINCT CASE WHEN lower(target) = lower(publisher) THEN request_id END) AS first_party,
       count(DISTINCT CASE WHEN lower(target) = lower(publisher) THEN request_id END) / count(DISTINCT request_id) AS share
FROM x WHERE publisher IS NOT NULL GROUP BY publisher
