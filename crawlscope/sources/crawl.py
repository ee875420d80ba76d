"""Readers for the crawl tables.

A table is a Parquet path (a single file or a folder, optionally laid out in
``date=.../client=...`` partitions) or a table of the session's catalog. Filters on
``date``/``client`` then prune partitions, and filters on ``rank``/``is_root_page``
reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlscope.sources.schemas import API_SIGHTINGS, PAGES, REQUEST_PARENTS, REQUESTS, SUFFIX_RULES


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUESTS).parquet(path)


def read_suffix_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUFFIX_RULES).parquet(path)


def read_request_parents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_PARENTS).parquet(path)


def read_api_sightings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(API_SIGHTINGS).parquet(path)


@dataclass(frozen=True)
class CrawlTables:
    """Locations of the three input tables, by default ``<dir>/<name>.parquet``."""

    pages_path: str
    requests_path: str
    suffix_rules_path: str

    @classmethod
    def in_dir(cls, data_dir: str) -> "CrawlTables":
        base = data_dir.rstrip("/")
        return cls(f"{base}/crawl_pages.parquet", f"{base}/crawl_requests.parquet",
                   f"{base}/suffix_rules.parquet")

    def pages(self, spark: SparkSession) -> DataFrame:
        return read_pages(spark, self.pages_path)

    def requests(self, spark: SparkSession) -> DataFrame:
        return read_requests(spark, self.requests_path)

    def suffix_rules(self, spark: SparkSession) -> DataFrame:
        return read_suffix_rules(spark, self.suffix_rules_path)


@dataclass(frozen=True)
class CatalogTables:
    """The same tables by their names in the session's catalog, all in one ``database``.
    Jobs take it in place of a data folder."""

    database: str

    def pages(self, spark: SparkSession) -> DataFrame:
        return spark.table(f"{self.database}.crawl_pages")

    def requests(self, spark: SparkSession) -> DataFrame:
        return spark.table(f"{self.database}.crawl_requests")

    def suffix_rules(self, spark: SparkSession) -> DataFrame:
        return spark.table(f"{self.database}.suffix_rules")
