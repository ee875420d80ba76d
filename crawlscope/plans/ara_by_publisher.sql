-- Per publisher: registering third parties and registered destinations.
WITH snap AS (SELECT page_id, page, custom_metrics FROM crawl_pages WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page AND rank <= 1000000),
ok AS (SELECT page_id, page, json_extract(custom_metrics, '$."privacy-sandbox".privacySandBoxAPIUsage') AS u
       FROM snap WHERE custom_metrics IS NOT NULL AND json_valid(custom_metrics) AND json_type(custom_metrics) = 'OBJECT'),
ent AS (SELECT page_id, page, e.key AS third_party_domain, e.value AS v
        FROM ok, json_each(ok.u) e WHERE json_type(ok.u) = 'OBJECT'),
usage_rows AS (SELECT page_id, page, third_party_domain, a.value->>'$' AS api
        FROM ent, json_each(ent.v) a WHERE json_type(ent.v) = 'ARRAY' AND a.type = 'VARCHAR'),
rd_hosts AS (SELECT DISTINCT host FROM (SELECT CASE WHEN strpos(page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END AS host FROM snap) h WHERE host IS NOT NULL),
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
usage AS (SELECT u.page_id, rd.registrable_domain AS publisher, u.third_party_domain, u.api
          FROM usage_rows u LEFT JOIN rd ON rd.host = CASE WHEN strpos(u.page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(u.page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END),
reg AS (
  SELECT page_id, publisher, third_party_domain,
         CASE WHEN strpos(api, 'attribution-reporting-register-source|') > 0
              THEN substr(api, 1, strpos(api, 'attribution-reporting-register-source|') - 1)
                   || substr(api, strpos(api, 'attribution-reporting-register-source|') + 38)
              ELSE api END AS rest
  FROM usage WHERE starts_with(lower(api), 'attribution-reporting-register-source|')),
parts AS (SELECT page_id, publisher, third_party_domain, unnest(string_split(rest, '|')) AS part FROM reg),
items AS (
  SELECT page_id, publisher, third_party_domain,
         'destination=' || regexp_replace(u, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g') AS item
  FROM (SELECT page_id, publisher, third_party_domain, unnest(string_split(substr(part, 13), ',')) AS u
        FROM parts WHERE starts_with(part, 'destination=')) d
  UNION ALL
  SELECT page_id, publisher, third_party_domain,
         regexp_replace(part, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g')
  FROM parts WHERE NOT starts_with(part, 'destination=')),
dest_hosts AS (
  SELECT *, CASE WHEN starts_with(item, 'destination=') THEN
           CASE WHEN strpos(substr(item, 13), '//') > 0 THEN CASE WHEN strpos(substr(item, 13), '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(substr(item, 13), '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END
                ELSE nullif(regexp_replace(regexp_replace(regexp_extract(substr(item, 13), '^([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END
         END AS dhost
  FROM items),
dd_hosts AS (SELECT DISTINCT host FROM (SELECT dhost AS host FROM dest_hosts) h WHERE host IS NOT NULL),
dd_rules AS (
  SELECT DISTINCT kind,
         CASE kind WHEN 1 THEN regexp_replace(lower(trim(rule)), '^\*\.', '')
                   WHEN 2 THEN regexp_replace(lower(trim(rule)), '^!', '')
                   ELSE lower(trim(rule)) END AS key
  FROM suffix_rules WHERE rule IS NOT NULL AND kind IN (0, 1, 2)),
dd_lab AS (SELECT host, string_split(lower(host), '.') AS parts, len(string_split(lower(host), '.')) AS n FROM dd_hosts),
dd_cand AS (SELECT host, n, k, array_to_string(parts[n - k + 1:n], '.') AS suf FROM dd_lab, range(1, n + 1) r(k)),
dd_match AS (
  SELECT c.host, c.k AS len, 0 AS is_exc FROM dd_cand c JOIN dd_rules r ON r.kind = 0 AND r.key = c.suf
  UNION ALL
  SELECT c.host, c.k + 1, 0 FROM dd_cand c JOIN dd_rules r ON r.kind = 1 AND r.key = c.suf WHERE c.k + 1 <= c.n
  UNION ALL
  SELECT c.host, c.k - 1, 1 FROM dd_cand c JOIN dd_rules r ON r.kind = 2 AND r.key = c.suf),
dd_len AS (
  SELECT host, CASE WHEN max(is_exc) = 1 THEN max(len) FILTER (WHERE is_exc = 1) ELSE max(len) END AS ps_len
  FROM dd_match GROUP BY host),
dd AS (
  SELECT l.host,
         CASE WHEN NOT regexp_full_match(l.host, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND m.ps_len IS NOT NULL AND l.n > m.ps_len
              THEN array_to_string(string_split(l.host, '.')[l.n - m.ps_len:l.n], '.') END AS registrable_domain
  FROM dd_lab l LEFT JOIN dd_len m USING (host)),
regs AS (SELECT d.page_id, d.publisher, d.third_party_domain, d.item, dd.registrable_domain AS destination
         FROM dest_hosts d LEFT JOIN dd ON dd.host = d.dhost)
SELECT publisher, count(DISTINCT third_party_domain) AS registering_third_parties,
       count(DISTINCT destination) AS destinations
FROM regs WHERE publisher IS NOT NULL GROUP BY publisher
