-- Domain part of each request URL after http(s)://, once per request id.
SELECT DISTINCT request_id, nullif(regexp_extract(url, 'https?://([^/]+)', 1), '') AS third_party_domain FROM crawl_requests
