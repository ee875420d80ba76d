-- Host and well-known file flags of each snapshot page.
SELECT s.page_id, CASE WHEN strpos(s.page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(s.page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END AS host, v.rws, v.attestation
FROM (SELECT page_id, page FROM crawl_pages WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page AND rank <= 1000000) s
LEFT JOIN (SELECT page_id, CASE WHEN json_type(json_extract(custom_metrics, '$."well-known"."/.well-known/related-website-set.json".found')) = 'BOOLEAN' THEN CAST(json_extract(custom_metrics, '$."well-known"."/.well-known/related-website-set.json".found') AS BOOLEAN) WHEN json_type(json_extract(custom_metrics, '$."well-known"."/.well-known/related-website-set.json".found')) = 'VARCHAR' AND lower(json_extract(custom_metrics, '$."well-known"."/.well-known/related-website-set.json".found')->>'$') IN ('true', 'false') THEN lower(json_extract(custom_metrics, '$."well-known"."/.well-known/related-website-set.json".found')->>'$') = 'true' END AS rws, CASE WHEN json_type(json_extract(custom_metrics, '$."well-known"."/.well-known/privacy-sandbox-attestations.json".found')) = 'BOOLEAN' THEN CAST(json_extract(custom_metrics, '$."well-known"."/.well-known/privacy-sandbox-attestations.json".found') AS BOOLEAN) WHEN json_type(json_extract(custom_metrics, '$."well-known"."/.well-known/privacy-sandbox-attestations.json".found')) = 'VARCHAR' AND lower(json_extract(custom_metrics, '$."well-known"."/.well-known/privacy-sandbox-attestations.json".found')->>'$') IN ('true', 'false') THEN lower(json_extract(custom_metrics, '$."well-known"."/.well-known/privacy-sandbox-attestations.json".found')->>'$') = 'true' END AS attestation
           FROM (SELECT page_id, custom_metrics FROM crawl_pages WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page AND rank <= 1000000 AND custom_metrics IS NOT NULL AND json_valid(custom_metrics) AND json_type(custom_metrics) = 'OBJECT') ok) v USING (page_id)
