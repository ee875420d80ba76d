"""Declared schemas of the crawl tables. Sources are never read with inference."""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
HEADERS = T.ArrayType(HEADER)

# One row per crawled page of a snapshot (date x client).
PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("client", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("is_root_page", T.BooleanType()),
    T.StructField("root_page", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("crawled_at", T.TimestampType()),
    T.StructField("custom_metrics", T.StringType()),
])

# One row per sub-request a page made while loading.
REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("client", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("is_root_page", T.BooleanType()),
    T.StructField("url", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("request_headers", HEADERS),
    T.StructField("response_headers", HEADERS),
    T.StructField("crawled_at", T.TimestampType()),
])

# The request whose redirect or script started a request.
REQUEST_PARENTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
])

# Public-suffix rules: kind 0 exact ("co.uk"), 1 wildcard ("*.ck"), 2 exception ("!www.ck").
API_SIGHTINGS = T.StructType([
    T.StructField("sighting_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("third_party_domain", T.StringType()),
    T.StructField("feature", T.StringType()),
])

SUFFIX_RULES = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("section", T.StringType()),
])
