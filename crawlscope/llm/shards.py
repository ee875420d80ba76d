"""Division of a corpus into shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.columns import bind
from crawlscope.llm.staging import staged

# Equal texts fall into one group; a group holds more texts only where a corpus has more
# distinct texts than this. The sizes of all groups fit into one row.
GROUPS = 1 << 15
# Each shard numbers its rows in this many independent portions.
PORTIONS = 256


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    """Shards that a greedy fill opens when none may exceed ``capacity``."""
    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("filled"))
    return F.aggregate(sizes, start, lambda s, size: F.when(
        s["filled"] + size <= capacity, F.struct(s["shards"].alias("shards"), (s["filled"] + size).alias("filled"))
    ).otherwise(F.struct((s["shards"] + 1).alias("shards"), size.alias("filled"))), lambda s: s["shards"])


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """The least capacity at which ``shards`` contiguous shards hold groups of these sizes, by
    bisection between the mean shard size (or the largest group) and that plus one group."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)
    largest = F.coalesce(F.array_max(sizes), F.lit(0)).cast("long")
    low = F.greatest(F.ceil(total / shards).cast("long"), largest)
    bounds = F.struct(low.alias("low"), (low + largest).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = F.floor((b["low"] + b["high"]) / 2).cast("long")
        return F.when(b["low"] >= b["high"], b).when(
            _shards_needed(sizes, middle) <= shards, F.struct(b["low"].alias("low"), middle.alias("high"))
        ).otherwise(F.struct((middle + 1).alias("low"), b["high"].alias("high")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda b: b["high"])


def _first_groups(groups: Column, capacity: Column) -> Column:
    """First group of each shard but the first, cutting as late as ``capacity`` allows."""
    start = F.struct(F.lit(0).cast("long").alias("filled"), F.array().cast("array<int>").alias("cuts"))
    return F.aggregate(groups, start, lambda s, g: F.when(
        s["filled"] + g["size"] <= capacity,
        F.struct((s["filled"] + g["size"]).alias("filled"), s["cuts"].alias("cuts"))
    ).otherwise(F.struct(g["size"].alias("filled"), F.concat(s["cuts"], F.array(g["grp"])).alias("cuts"))),
        lambda s: s["cuts"])


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    groups: int = GROUPS) -> DataFrame:
    """Put every document into one of ``shards`` shards so that the largest is as small as can be.

    Equal texts form a group that is never cut. Groups are ordered by a hash of the text, so
    that a shard is a fair mix; contiguous runs of groups become shards, cut at the smallest
    capacity that suffices. A document's size is the UTF-8 bytes of its text plus 1.

    Returns one row for each input row: the id column, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, the row's number within its shard, from 0 without gaps. A null text counts as
    an empty one. Repeated rows go to the same shard, each with a slot of its own. With fewer
    groups than shards, or an empty table, the last shards stay empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("grp")), "shard-rows")

    sizes = rows.groupBy("grp").agg(F.sum("size").alias("size")).agg(
        F.array_sort(F.collect_list(F.struct("grp", "size"))).alias("groups"))
    cuts = sizes.select(bind(F.col("groups"), lambda g: bind(
        bind(g["size"], lambda s: smallest_capacity(s, shards)), lambda capacity: _first_groups(g, capacity)))).first()[0]
    shard = F.lit(0)
    for cut in cuts:
        shard = shard + (F.col("grp") >= cut).cast("int")

    # A row's slot is the number of rows in the earlier portions of its shard plus its place in its own.
    rows = rows.withColumn("shard", shard).withColumn("portion", F.pmod(F.hash("id"), F.lit(PORTIONS)))
    counts = rows.groupBy("shard", "portion").count()
    before = counts.selectExpr(
        "shard", "portion", "coalesce(sum(count) OVER (PARTITION BY shard ORDER BY portion "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before")
    placed = rows.selectExpr("*", "row_number() OVER (PARTITION BY shard, portion ORDER BY id, text_crc32) - 1 AS place")
    return (placed.join(F.broadcast(before), ["shard", "portion"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("place")).cast("long").alias("slot")))
