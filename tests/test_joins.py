"""Broadcast only behind a row and byte check; pairs of a frequent key in many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from crawlscope.operators.joins import broadcast_if_small, join_in_blocks, side_size


def _hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_small_side_is_broadcast(spark):
    df = spark.createDataFrame([(i, f"d{i}.test") for i in range(10)], "id int, domain string")
    assert side_size(df, 100)[0] == 10
    assert _hinted(broadcast_if_small(df))


def test_side_over_the_row_or_byte_bound_is_not(spark):
    df = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "id int, text string")
    rows, size = side_size(df, 100)
    assert rows == 50 and size > 50 * 1000
    assert not _hinted(broadcast_if_small(df, max_rows=20))
    assert not _hinted(broadcast_if_small(df, max_bytes=10_000))
    assert _hinted(broadcast_if_small(df, max_bytes=10 ** 6))


def test_blocks_give_each_pair_once_and_split_a_frequent_key(spark):
    left = spark.createDataFrame([("a", i) for i in range(70)] + [("b", 1), ("b", None), ("c", 1), (None, 1)], "k string, x int")
    right = spark.createDataFrame([("a", i) for i in range(45)] + [("b", 1), ("b", 1), ("d", 1), (None, 1)], "k string, y int")
    joined, tasks = join_in_blocks(left, right, ["k"], block_rows=10)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, left.join(right, "k").collect()))
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 4 and max(per_task) < 0.5 * sum(per_task) and tasks == 8
