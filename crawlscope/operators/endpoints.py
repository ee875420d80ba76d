"""URL patterns under which third parties are called, with the parts that vary merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crawlscope.operators.tokens import SENT_CHANNELS, all_tokens
from crawlscope.session import shared_dir

VARYING = "*"


def third_party_paths(requests: DataFrame) -> DataFrame:
    """``(domain, site, rest, requests, with_identifier)`` of requests to a domain other than the site:
    ``rest`` has the segments of the URL's path. ``requests`` has each request once."""
    path = F.regexp_extract("url", r"//[^/?#]*/?([^?#]*)", 1)
    identifier = F.size(all_tokens(SENT_CHANNELS)) > 0
    return (requests.where("site != domain").groupBy("domain", "site", F.split(path, "/", -1).alias("rest"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(identifier).alias("with_identifier")))


def tracking_endpoints(paths: DataFrame, most: int = 20) -> DataFrame:
    """Per domain and path template: requests, sites and requests that carry an identifier.

    Templates form segment by segment from the left. Among the requests of a domain whose templates
    agree so far, each next segment becomes ``*`` if there are more than ``most`` different ones.

    Each round adds one segment to all templates. A group of requests with no more than ``most``
    different rests can't branch further, so it is done at once, however long its paths."""
    shared_dir(paths.sparkSession)
    key, counts = ["domain", "template"], [F.sum(c).alias(c) for c in ("requests", "with_identifier")]
    open_ = paths.withColumn("template", F.lit("")).checkpoint()
    done = []
    while not open_.isEmpty():
        groups = open_.groupBy(*key).agg(F.count_distinct(F.get("rest", F.lit(0))).alias("next"), F.count_distinct("rest").alias("rests"))
        rows = open_.join(groups, key)
        done.append(rows.where(F.col("rests") <= most).select(
            "domain", F.concat_ws("/", "template", F.array_join("rest", "/")).alias("template"), "site", "requests", "with_identifier"))
        segment = F.when(F.col("next") > most, VARYING).otherwise(F.col("rest")[0])
        grown = rows.where(F.col("rests") > most).select(
            "domain", "site", F.concat_ws("/", "template", segment).alias("template"),
            F.slice("rest", F.lit(2), F.size("rest")).alias("rest"), "requests", "with_identifier")
        grown = grown.groupBy(*key, "site", "rest").agg(*counts).checkpoint()
        done.append(grown.where(F.size("rest") == 0).select(*key, "site", "requests", "with_identifier"))
        open_ = grown.where(F.size("rest") > 0)
    if not done:
        done = [open_.select(*key, "site", "requests", "with_identifier")]
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    return (every.groupBy(*key, "site").agg(*counts).groupBy(*key)
            .agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("sites"), F.sum("with_identifier").alias("with_identifier")))
