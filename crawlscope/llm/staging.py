"""Intermediate tables of one job run, written to the folder the cluster shares."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from crawlscope.session import delete_own, new_work_path

# Where staged() notes the folders that staged_alone() deletes.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back: computed
    once however often it is used, and still there when an executor is lost."""
    path = new_work_path(df.sparkSession, label)
    if (noted := _on_the_way.get()) is not None:
        noted.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_alone(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """The result of ``build`` staged, without the tables that ``build`` staged on the way: they are
    deleted once the result is written, so only the result may read them."""
    noted: list[str] = []
    before = _on_the_way.set(noted)
    try:
        df = build()
    finally:
        _on_the_way.reset(before)
    result = staged(df, label)
    for path in noted:
        delete_own(df.sparkSession, path)
    return result


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Passes at most so many rows at once to Python in the jobs run meanwhile. Batches of whole
    texts are held several times over, by the executor and by each of its Python workers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
