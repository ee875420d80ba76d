-- Pages of the 2024-06-01 desktop snapshot: root pages ranked at most 1 000 000.
SELECT * FROM crawl_pages WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page AND rank <= 1000000
