"""Snapshot selection: one crawl date and client, root pages, a rank ceiling.

All four conditions are plain predicates on the scan, so Catalyst prunes
``date``/``client`` partitions and pushes ``rank``/``is_root_page`` into the
Parquet reader. A NULL rank or NULL root flag fails the test.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class Snapshot:
    date: str | dt.date | None = "2024-06-01"
    client: str | None = "desktop"
    root_only: bool = True
    max_rank: int | None = 1_000_000

    def with_(self, **changes) -> "Snapshot":
        return replace(self, **changes)

    def page_condition(self) -> Column:
        parts = []
        if self.date is not None:
            parts.append(F.col("date") == F.lit(self.date).cast("date"))
        if self.client is not None:
            parts.append(F.col("client") == F.lit(self.client))
        if self.root_only:
            parts.append(F.col("is_root_page"))
        if self.max_rank is not None:
            parts.append(F.col("rank") <= F.lit(self.max_rank))
        # A plain conjunction (NULL drops the row) so the scan receives it as pushed filters.
        return functools.reduce(lambda a, b: a & b, parts, F.lit(True))

    def request_condition(self) -> Column:
        return self.with_(max_rank=None).page_condition()


DEFAULT_SNAPSHOT = Snapshot()
# Publishers whose pages rank in the top thousand, as the cookie-sync study uses.
TOP_RANK = 1000


def page_snapshot(pages: DataFrame, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Rows of ``pages`` in the snapshot, columns unchanged, no deduplication."""
    return pages.where(snap.page_condition())


def request_snapshot(requests: DataFrame, snap: Snapshot = DEFAULT_SNAPSHOT) -> DataFrame:
    """Rows of ``requests`` of the snapshot's date and client made by root pages."""
    return requests.where(snap.request_condition())
