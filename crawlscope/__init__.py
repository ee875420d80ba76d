"""crawlscope: web-privacy analytics over web-crawl snapshots, as Spark DataFrame jobs.

The library reads two crawl tables (pages with their JSON metrics, and the
sub-requests each page made) plus a public-suffix rule table, and answers
questions such as: which third parties use which browser-privacy APIs on which
publishers, which ad destinations are registered for attribution reporting,
which hosts may serve well-known privacy files, and which identifiers are
shared between domains (cookie syncing).

Layout:
    sources/    declared schemas and readers for the crawl tables
    functions/  Column builders (URL parsing, JSON metrics, hint names, tokens)
    operators/  DataFrame -> DataFrame jobs (snapshots, domains, features, ...)
    plans/      named end-to-end jobs taking (spark, data_dir)
    streaming/  Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
