-- Per client and feature: publishers and third parties.
WITH snap AS (SELECT page_id, page, custom_metrics, client FROM crawl_pages WHERE date = DATE '2024-06-01' AND is_root_page AND rank <= 1000000),
ok AS (SELECT page_id, page, client, json_extract(custom_metrics, '$."privacy-sandbox".privacySandBoxAPIUsage') AS u
       FROM snap WHERE custom_metrics IS NOT NULL AND json_valid(custom_metrics) AND json_type(custom_metrics) = 'OBJECT'),
ent AS (SELECT page_id, page, client, e.key AS third_party_domain, e.value AS v
        FROM ok, json_each(ok.u) e WHERE json_type(ok.u) = 'OBJECT'),
usage_rows AS (SELECT page_id, page, client, third_party_domain, a.value->>'$' AS api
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
usage AS (SELECT u.page_id, rd.registrable_domain AS publisher, u.third_party_domain, u.api, u.client
          FROM usage_rows u LEFT JOIN rd ON rd.host = CASE WHEN strpos(u.page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(u.page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END),
hint_raw AS (
  SELECT page_id, client, publisher, third_party_domain, api,
         regexp_replace(part, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g') AS hint, pos
  FROM (SELECT page_id, client, publisher, third_party_domain, api,
               unnest(regexp_split_to_array(substr(api, 11), '[,\n\x00]')) AS part,
               generate_subscripts(regexp_split_to_array(substr(api, 11), '[,\n\x00]'), 1) AS pos
        FROM usage WHERE starts_with(api, 'accept-ch|')) x),
hints AS (
  SELECT page_id, client, publisher, third_party_domain, api, hint,
         CAST(row_number() OVER (PARTITION BY page_id, third_party_domain, api, dup ORDER BY pos) AS INTEGER) AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY page_id, third_party_domain, api, pos) AS dup FROM hint_raw) y
  WHERE hint <> ''),
features AS (
  SELECT DISTINCT client, publisher, third_party_domain, CASE WHEN hint IN ('UA', 'Arch', 'Bitness', 'Full-Version-List', 'Mobile', 'Model', 'Platform', 'Platform-Version', 'WoW64') THEN 'Sec-CH-UA-' || hint ELSE replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(array_to_string(list_transform(string_split(hint, '-'), lambda s: upper(left(s, 1)) || lower(substr(s, 2))), '-'), 'Ch', 'CH'), 'Ua', 'UA'), 'Wow64', 'WoW64'), 'Dpr', 'DPR'), 'Rtt', 'RTT'), 'Ect', 'ECT'), 'Etc', 'ETC'), '-Architecture', '-Arch'), '-Arc', '-Arch'), '-Archh', '-Arch'), '-Factors', '-Factor'), '-ETC', '-ECT'), '-Modal', '-Model'), '-UA-UA', '-UA'), '-UAm', '-UA'), 'UAmodel', 'UA-Model'), 'UAplatform', 'UA-Platform'), 'Secch-UA', 'Sec-CH-UA'), 'CH-Width', 'CH-Viewport-Width'), '-UAodel', '-UA-Model'), '-Platformua-Platform', '-Platform'), '-Platformuser-Agent', '-Platform'), '-Version"', '-Version') END AS feature FROM hints
  UNION
  SELECT client, publisher, third_party_domain,
         CASE WHEN strpos(api, 'opics') > 0 AND strpos(substr(api, strpos(api, 'opics') + 5), '|') > 0 THEN split_part(api, '|', 1) || '-' || split_part(api, '|', 2)
              WHEN starts_with(api, 'attribution-reporting-register-source') THEN split_part(api, '|', 1)
              ELSE api END
  FROM usage WHERE NOT starts_with(api, 'accept-ch|'))
SELECT client, feature, count(DISTINCT publisher) AS publishers, count(DISTINCT third_party_domain) AS third_parties
FROM features GROUP BY ALL
