"""Declared schemas and readers for the crawl tables."""

from crawlscope.sources.schemas import PAGES, REQUESTS, SUFFIX_RULES, HEADER
from crawlscope.sources.crawl import CatalogTables, CrawlTables, read_pages, read_requests, read_suffix_rules

__all__ = ["PAGES", "REQUESTS", "SUFFIX_RULES", "HEADER", "CatalogTables", "CrawlTables",
           "read_pages", "read_requests", "read_suffix_rules"]
