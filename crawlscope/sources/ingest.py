"""Loading raw crawl files into clean, partitioned tables.

Rows are read with the declared schema (no inference), checked, and split into
the clean table and a quarantine table that records why a row was refused. The
clean table is partitioned by ``date`` and ``client``. A rerun after a stop writes
only keys the table does not hold yet, so the table never holds a key twice:
Spark's commit protocol publishes a write's files only when the write job
commits, so a stopped run leaves no partial rows behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from crawlscope.functions.metrics import metrics_ok, parse_metrics
from crawlscope.session import path_exists
from crawlscope.sources.schemas import PAGES, REQUESTS

CLIENTS = ["desktop", "mobile"]


def _reason(checks: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def _write_new_keys(spark: SparkSession, clean: DataFrame, key: str, table_path: str) -> None:
    if path_exists(spark, table_path):
        # The declared schema also reads a folder that a stopped first write left without files.
        done = spark.read.schema(clean.schema).parquet(table_path).select(key)
        clean = clean.join(done, key, "left_anti")
    clean.write.mode("append").partitionBy("date", "client").parquet(table_path)


def _quarantine(spark: SparkSession, refused: DataFrame, path: str) -> None:
    """Add the refused rows that the quarantine doesn't hold yet."""
    if path_exists(spark, path):
        refused = refused.exceptAll(spark.read.schema(refused.schema).parquet(path))
    refused.write.mode("append").parquet(path)


def ingest_pages(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str) -> None:
    """Clean page table with ``metrics_ok``; refused rows go to quarantine with a reason."""
    raw = spark.read.schema(PAGES).parquet(source_path)
    reason = _reason([
        ("null_page_id", F.col("page_id").isNull()),
        ("null_date", F.col("date").isNull()),
        ("null_client", F.col("client").isNull()),
        ("null_page", F.col("page").isNull()),
        ("bad_client", ~F.col("client").isin(*CLIENTS)),
    ])
    checked = raw.withColumn("reason", reason)
    _quarantine(spark, checked.where(F.col("reason").isNotNull()), quarantine_path)
    clean = (checked.where(F.col("reason").isNull()).drop("reason")
             .withColumn("metrics_ok", metrics_ok(parse_metrics("custom_metrics")))
             .dropDuplicates(["page_id"]))
    _write_new_keys(spark, clean, "page_id", table_path)


def ingest_requests(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str) -> None:
    """Clean request table, one row per request id; refused rows go to quarantine."""
    raw = spark.read.schema(REQUESTS).parquet(source_path)
    reason = _reason([
        ("null_request_id", F.col("request_id").isNull()),
        ("null_date", F.col("date").isNull()),
        ("null_client", F.col("client").isNull()),
        ("null_page", F.col("page").isNull()),
        ("null_url", F.col("url").isNull()),
    ])
    checked = raw.withColumn("reason", reason)
    _quarantine(spark, checked.where(F.col("reason").isNotNull()), quarantine_path)
    clean = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["request_id"])
    _write_new_keys(spark, clean, "request_id", table_path)
