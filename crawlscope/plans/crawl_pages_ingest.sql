-- Clean page rows with a metrics_ok flag, one per page id.
SELECT p.*, coalesce(v.ok, false) AS metrics_ok
FROM (SELECT * FROM crawl_pages WHERE page_id IS NOT NULL AND date IS NOT NULL AND client IN ('desktop', 'mobile')
      AND page IS NOT NULL QUALIFY row_number() OVER (PARTITION BY page_id) = 1) p
LEFT JOIN (SELECT page_id, true AS ok FROM crawl_pages WHERE custom_metrics IS NOT NULL AND json_valid(custom_metrics) AND json_type(custom_metrics) = 'OBJECT') v USING (page_id)
