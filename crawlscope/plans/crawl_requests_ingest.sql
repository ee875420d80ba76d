-- Clean request rows, one per request id.
SELECT * FROM crawl_requests WHERE request_id IS NOT NULL AND date IS NOT NULL AND client IS NOT NULL
  AND page IS NOT NULL AND url IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id) = 1
