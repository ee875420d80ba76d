"""Shared plumbing of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlscope.operators.domains import SuffixRules
from crawlscope.sources.crawl import CatalogTables, CrawlTables, read_api_sightings, read_request_parents


def tables(data_dir: str | CatalogTables) -> CrawlTables | CatalogTables:
    return data_dir if isinstance(data_dir, CatalogTables) else CrawlTables.in_dir(data_dir)


def rules(spark: SparkSession, data_dir: str) -> SuffixRules:
    return SuffixRules.from_table(tables(data_dir).suffix_rules(spark))


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(data_dir).pages(spark)


def request_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_request_parents(spark, f"{data_dir.rstrip('/')}/request_parents.parquet")


def api_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_api_sightings(spark, f"{data_dir.rstrip('/')}/api_sightings.parquet")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(data_dir).requests(spark)
