-- Requests of the 2024-06-01 desktop snapshot made by root pages.
SELECT request_id, date, client, page, url, request_headers, response_headers FROM crawl_requests WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page
