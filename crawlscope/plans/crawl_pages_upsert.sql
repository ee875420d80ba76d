-- Latest crawl per (date, client, page), ties to the greatest page id.
SELECT date, client, page, page_id, is_root_page, root_page, rank, crawled_at, custom_metrics FROM crawl_pages
QUALIFY row_number() OVER (PARTITION BY date, client, page ORDER BY crawled_at DESC, page_id DESC) = 1
