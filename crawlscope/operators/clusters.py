"""Behaviour clusters of third parties from their browser-privacy feature use.

Each third party gets a profile: for every feature of the wide adoption tables,
the share of its publishers on which it uses that feature, plus one share for
all other features. Profiles are clustered with Spark ML k-means, which runs its
iterations as distributed aggregations; the input is one row per third party,
so its size follows the number of third parties, not of pages.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from crawlscope.operators.adoption import sql_text, wide_features

DEFAULT_CLUSTERS = 8
DEFAULT_SEED = 42
TOP_FEATURES = 3
PROFILES_PER_PARTITION = 50_000
OTHER = "(other)"


def profile_dimensions() -> list[str]:
    """Names of the profile dimensions, in vector order."""
    return wide_features() + [OTHER]


def third_party_profiles(features: DataFrame) -> DataFrame:
    """``(third_party_domain, publishers, features_used, profile)``: ``profile`` is an
    array of shares in [0, 1], one per :func:`profile_dimensions` entry."""
    dims = wide_features()
    f = features.where(F.col("third_party_domain").isNotNull() & F.col("publisher").isNotNull())
    known = F.col("feature").isin(*dims)
    counts = (f.groupBy("third_party_domain", "feature")
              .agg(F.count_distinct("publisher").alias("n")))
    totals = (f.groupBy("third_party_domain")
              .agg(F.count_distinct("publisher").alias("publishers"),
                   F.count_distinct("feature").alias("features_used"),
                   F.count_distinct(F.when(~known, F.col("publisher"))).alias("other")))
    # Wide expressions are written as SQL text: one call per column while the plan
    # is built, where composing Column objects takes several per column.
    per_dim = (counts.where(known).groupBy("third_party_domain")
               .agg(*[F.expr(f"max(CASE WHEN feature = {sql_text(d)} THEN n END) AS _{i}")
                      for i, d in enumerate(dims)]))
    prof = totals.join(per_dim, "third_party_domain", "left")
    shares = [f"CAST(coalesce(_{i}, 0) / publishers AS DOUBLE)" for i in range(len(dims))]
    shares.append("CAST(other / publishers AS DOUBLE)")
    return prof.select("third_party_domain", "publishers", F.col("features_used").cast("int").alias("features_used"),
                       F.expr(f"array({', '.join(shares)})").alias("profile"))


def cluster_third_parties(features: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = DEFAULT_SEED,
                          max_iter: int = 50) -> DataFrame:
    """``(third_party_domain, cluster, publishers, features_used, cluster_size,
    cluster_features)``: k-means cluster of each third party's profile, with the
    cluster's size and its most used features (largest centre shares first).
    The profiles stay cached for the returned frame, which reads them."""
    # The profile reads the feature triples twice (per-feature counts and per-third-
    # party totals); they are a reduced table (one row per triple), so they are
    # cached for the build instead of parsed from the page metrics twice.
    triples = features.select("publisher", "third_party_domain", "feature").persist()
    built = third_party_profiles(triples).withColumn("v", array_to_vector("profile")).persist()
    sizes = built.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("profile").alias("d")).first()
    # k-means cannot place more centres than there are distinct profiles.
    n, distinct_profiles = int(sizes["n"]), int(sizes["d"])
    # k-means passes over the profiles once per iteration: size their partitions
    # by row count, not by the shuffle width of the aggregation that built them.
    # Sorted within partitions, so the row order k-means sees (and its result for a
    # given seed) does not depend on the order shuffle blocks arrive in.
    prof = (built.repartition(max(1, -(-n // PROFILES_PER_PARTITION)), "third_party_domain")
            .sortWithinPartitions("third_party_domain").persist())
    prof.count()
    built.unpersist()
    triples.unpersist()
    if n == 0:
        return prof.select("third_party_domain", F.lit(None).cast("int").alias("cluster"), "publishers",
                           "features_used", F.lit(None).cast("long").alias("cluster_size"),
                           F.lit(None).cast("array<string>").alias("cluster_features"))
    model = KMeans(k=max(1, min(k, distinct_profiles)), seed=seed, maxIter=max_iter, featuresCol="v",
                   predictionCol="cluster").fit(prof)
    assigned = model.transform(prof).withColumn("cluster", F.col("cluster").cast("int"))
    dims = profile_dimensions()
    centres = model.clusterCenters()
    # Centres are k x dimensions numbers, the model's own output; their top features
    # become a k-row table joined back to the assignments.
    tops = []
    for c, centre in enumerate(centres):
        order = sorted(range(len(dims)), key=lambda i: (-centre[i], dims[i]))
        tops.append((c, [dims[i] for i in order[:TOP_FEATURES] if centre[i] > 0]))
    spark = features.sparkSession
    top_df = spark.createDataFrame(tops, "cluster int, cluster_features array<string>")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = (assigned.join(F.broadcast(sizes), "cluster").join(F.broadcast(top_df), "cluster", "left")
           .select("third_party_domain", "cluster", "publishers", "features_used", "cluster_size",
                   "cluster_features"))
    return out

