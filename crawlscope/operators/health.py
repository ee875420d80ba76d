"""Crawl-health reports: lateness, request domains, first-party share, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlscope.functions.urls import host_of_url, request_domain
from crawlscope.operators.domains import SuffixRules, with_registrable_domain

SECONDS_PER_DAY = 86_400


def _delay_seconds() -> F.Column:
    # Seconds from the start of the snapshot date (UTC) to the crawl time;
    # independent of the session time zone.
    return F.unix_seconds(F.col("crawled_at")) - F.unix_date(F.col("date")).cast("long") * SECONDS_PER_DAY


def late_crawls(pages: DataFrame, requests: DataFrame, late_days: int = 30) -> DataFrame:
    """Per table, date and client: rows, late rows (crawled ``late_days`` or more days after
    the snapshot date) and the largest delay in whole days. Requests count once per id."""
    threshold = late_days * SECONDS_PER_DAY
    p = pages.select(F.lit("crawl_pages").alias("table_name"), "date", "client",
                     _delay_seconds().alias("delay"))
    # Repeated deliveries of a request are exact copies: collapse them per id first.
    r = (requests.groupBy("date", "client", "request_id").agg(F.max(_delay_seconds()).alias("delay"))
         .select(F.lit("crawl_requests").alias("table_name"), "date", "client", "delay"))
    both = p.unionByName(r)
    return (both.groupBy("table_name", "date", "client")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") >= threshold, 1)).alias("late"),
                 F.floor(F.max("delay") / SECONDS_PER_DAY).cast("int").alias("max_delay_days")))


def third_party_requests(snapshot_requests: DataFrame, rules: SuffixRules) -> DataFrame:
    """Per request domain: distinct requests, pages and publishers it serves. Rows with the same
    request id are copies, so that requests are counted by page and added up, and publishers
    are looked up once for each page that a domain serves."""
    r = (snapshot_requests.select("request_id", "page", request_domain("url").alias("third_party_domain"))
         .where(F.col("third_party_domain").isNotNull())
         .groupBy("third_party_domain", "page").agg(F.count_distinct("request_id").alias("requests")))
    return (with_registrable_domain(r, host_of_url("page"), rules, out="publisher").groupBy("third_party_domain")
            .agg(F.sum("requests").alias("requests"), F.count("page").alias("pages"),
                 F.count_distinct("publisher").alias("publishers")))


def first_party_share(snapshot_requests: DataFrame, rules: SuffixRules) -> DataFrame:
    """Per publisher: distinct requests, those to its own registrable domain, and the share."""
    r = with_registrable_domain(snapshot_requests.select("request_id", "page", "url"), host_of_url("page"),
                                rules, out="publisher").where(F.col("publisher").isNotNull())
    r = with_registrable_domain(r, host_of_url("url"), rules, out="target")
    first = F.lower(F.col("target")) == F.lower(F.col("publisher"))
    agg = (r.groupBy("publisher")
           .agg(F.count_distinct("request_id").alias("requests"),
                F.count_distinct(F.when(first, F.col("request_id"))).alias("first_party")))
    return agg.withColumn("share", F.col("first_party").cast("double") / F.col("requests").cast("double"))


def sample_rows(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample: a row is kept when a seeded 64-bit hash of its
    key falls in the lowest ``fraction`` of the hash range. The choice depends only on
    the key and the seed, never on row order or partitioning."""
    buckets = 1 << 40
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))
