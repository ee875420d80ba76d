"""Ingest, merge and streaming jobs: restart, idempotence and resume."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from crawlscope.operators.snapshot import page_snapshot
from crawlscope.sources.ingest import ingest_pages, ingest_requests


def fresh(label):
    return tempfile.mkdtemp(prefix=f"crawlscope-{label}-")


def test_page_ingest_quarantines_and_restarts_without_duplicates(spark, odd_dir):
    src = os.path.join(odd_dir, "crawl_pages.parquet")
    base = fresh("ingest")
    table, quarantine = f"{base}/table", f"{base}/quarantine"
    ingest_pages(spark, src, table, quarantine)
    ingest_pages(spark, src, table, quarantine)
    out = spark.read.parquet(table)
    raw = spark.read.parquet(src)
    good = raw.where(F.col("page_id").isNotNull() & F.col("date").isNotNull() & F.col("page").isNotNull()
                     & F.col("client").isin("desktop", "mobile"))
    assert out.count() == out.select("page_id").distinct().count() == good.select("page_id").distinct().count()
    assert set(out.columns) >= {"metrics_ok", "date", "client"}


def test_request_ingest_drops_repeated_deliveries(spark, odd_dir):
    src = os.path.join(odd_dir, "crawl_requests.parquet")
    base = fresh("ingest-req")
    ingest_requests(spark, src, f"{base}/t", f"{base}/q")
    ingest_requests(spark, src, f"{base}/t", f"{base}/q")
    out = spark.read.parquet(f"{base}/t")
    assert out.count() == out.select("request_id").distinct().count() == \
        spark.read.parquet(src).where("request_id is not null").select("request_id").distinct().count()


def split_pages(spark, src, folder, parts=3):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(F.pmod(F.col("page_id"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]
