"""Bundles of browser-privacy features: what third parties call together on a site.

A bundle shows which product a third party runs: an ad auction, a login helper and a
reporting library each call their own set of features.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

from crawlscope.session import new_work_path

SMALLEST = 3
MIN_SHARE = 0.01


def feature_bundles(sightings: DataFrame, min_share: float = MIN_SHARE, smallest: int = SMALLEST) -> DataFrame:
    """``(features, n_features, uses, share, lift)``: each set of ``smallest`` or more features
    that occurs together in at least ``min_share`` of all uses.

    A use is one third party on one site, whatever the case of their names, with all features
    seen there; sightings that lack one of the three are left out and repeated ones count once.
    A set is listed only if no larger one has as many uses, since its features then never occur
    without the others. ``lift`` says how many times as often the features meet as they would
    if each came by itself. The number of sets depends on ``min_share``, not on the number of
    sightings; the trees that count them are spread over the executors by feature.
    """
    spark = sightings.sparkSession
    uses = (sightings.dropna(subset=["site", "third_party_domain", "feature"])
            .groupBy(F.lower("site").alias("site"), F.lower("third_party_domain").alias("third_party"))
            .agg(F.collect_set("feature").alias("items")).select("items"))
    path = new_work_path(spark, "feature-uses")
    uses.write.parquet(path)
    uses = spark.read.schema(uses.schema).parquet(path)
    total = uses.count()

    frequent = FPGrowth(itemsCol="items", minSupport=min_share).fit(uses).freqItemsets
    path = new_work_path(spark, "frequent-features")
    frequent.select(F.sort_array("items").alias("features"), F.col("freq").alias("uses")).write.parquet(path)
    frequent = spark.read.schema("features array<string>, uses long").parquet(path)

    # The most uses of any set with one feature more.
    extended = (frequent.where(F.size("features") > smallest)
                .select(F.explode("features").alias("left_out"), "features", "uses")
                .groupBy(F.array_remove("features", F.col("left_out")).alias("features"))
                .agg(F.max("uses").alias("extended_uses")))
    closed = (frequent.where(F.size("features") >= smallest).join(extended, "features", "left")
              .where("extended_uses IS NULL OR extended_uses < uses"))
    alone = frequent.where(F.size("features") == 1).select(F.col("features")[0].alias("feature"), F.col("uses").alias("alone"))
    by_chance = (closed.select("features", "uses", F.explode("features").alias("feature")).join(alone, "feature")
                 .groupBy("features", "uses").agg(F.sum(F.log(F.col("alone") / F.lit(total))).alias("log_chance")))
    share = F.col("uses") / F.lit(total)
    return by_chance.select("features", F.size("features").alias("n_features"), "uses", share.alias("share"),
                            (share / F.exp("log_chance")).alias("lift"))
