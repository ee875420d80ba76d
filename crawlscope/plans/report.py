"""All result tables of a crawl snapshot in one run."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from crawlscope.operators.snapshot import DEFAULT_SNAPSHOT, Snapshot
from crawlscope.plans import attribution, cookiesync, sandbox
from crawlscope.session import new_work_path
from crawlscope.sources.crawl import CatalogTables

RESULT_TABLES = {
    "adoption_by_publisher": sandbox.adoption_by_publisher,
    "adoption_by_third_party": sandbox.adoption_by_third_party,
    "ara_destinations_by_third_party": attribution.ara_destinations_by_third_party,
    "ara_third_parties_by_destination": attribution.ara_third_parties_by_destination,
    "wellknown_candidates": sandbox.wellknown_candidates,
    "cookie_sync_matched_only": cookiesync.cookie_sync_matched_only,
}


def snapshot_report(spark: SparkSession, tables: str | CatalogTables, snap: Snapshot = DEFAULT_SNAPSHOT,
                    out_dir: str | None = None) -> DataFrame:
    """Write the result tables of one snapshot below ``out_dir`` and list them with their row counts.

    ``tables`` names the catalog database of the crawl tables, or is a data folder. Each result is a
    Parquet table kept apart by date and client; a rerun replaces the snapshot's own part of it and
    leaves other snapshots alone, so a run that was stopped can simply be started again."""
    out_dir = (out_dir or new_work_path(spark, "snapshot-report")).rstrip("/")
    counts = []
    for name, job in RESULT_TABLES.items():
        part = f"{out_dir}/{name}/date={snap.date}/client={snap.client}"
        result = job(spark, tables, snap)
        result.write.mode("overwrite").parquet(part)
        stored = spark.read.schema(result.schema).parquet(part)
        counts.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    return functools.reduce(DataFrame.unionByName, counts)
