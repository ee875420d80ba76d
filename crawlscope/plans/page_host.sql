-- Host of every page URL.
SELECT page_id, CASE WHEN strpos(page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END AS host FROM crawl_pages
