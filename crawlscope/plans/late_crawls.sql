-- Rows crawled 30 or more days after their snapshot date, per table, date and client.
WITH rows_ AS (
  SELECT 'crawl_pages' AS table_name, date, client, (epoch(crawled_at) - epoch(CAST(date AS TIMESTAMP))) AS delay FROM crawl_pages
  UNION ALL
  SELECT 'crawl_requests', date, client, (epoch(crawled_at) - epoch(CAST(date AS TIMESTAMP))) FROM (SELECT DISTINCT request_id, date, client, crawled_at FROM crawl_requests) r)
SELECT table_name, date, client, count(*) AS rows, count(*) FILTER (WHERE delay >= 30 * 86400) AS late,
       CAST(floor(max(floor(delay)) / 86400) AS INTEGER) AS max_delay_days
FROM rows_ GROUP BY ALL
