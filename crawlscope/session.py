"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splits hot partitions (one
# publisher may hold a large share of all requests).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming de-duplication keeps every key it has seen (request ids, feature
    # triples): RocksDB holds that state on local disk, spread over the shuffle
    # partitions, instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per scan split and per shuffle partition: large enough that a
# 100 TB crawl runs in a few hundred thousand tasks, small enough that one
# partition's aggregation and sort fit in an executor's memory share.
PARTITION_BYTES = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """Shuffle partitions for a job reading ``input_bytes``: one per
    ``partition_bytes`` of input, and 200 at least. AQE then coalesces the
    partitions a selective job leaves small."""
    wanted = -(-max(int(input_bytes), 0) // partition_bytes)
    return max(MIN_SHUFFLE_PARTITIONS, wanted)


def build_session(master: str | None = None, app_name: str = "crawlscope",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings.

    ``shuffle_partitions`` sets the shuffle width directly; otherwise, given the
    size of the input tables, ``input_bytes`` sizes it (:func:`shuffle_partitions_for`).
    """
    if shuffle_partitions is None and input_bytes is not None:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Largest dictionary of a column in a written Parquet file. Parquet's own bound is 1 MB, beyond
# which it writes a value out again in every row.
DICTIONARY_BYTES = 16 * 1024 * 1024


def keep_long_values_once(spark: SparkSession) -> None:
    """Let Parquet files that this session writes hold values of several MB once for all rows that
    repeat them, unless the session has its own ``parquet.dictionary.page.size``."""
    if spark.conf.get("parquet.dictionary.page.size", None) is None:
        spark.conf.set("parquet.dictionary.page.size", str(DICTIONARY_BYTES))


# Partitions of a table for which one task keeps files open at once.
OPEN_PARTITIONS = 16


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int = OPEN_PARTITIONS) -> Iterator[None]:
    """Writes partitioned tables row by row meanwhile. Spark would otherwise hold all rows of a task, to sort
    them by partition first; now it sorts only the rows that come after so many partitions in a task."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and materialised stages.

    Taken from ``spark.checkpoint.dir``. Only in local mode, when nothing is
    configured, a fresh temporary folder is created and registered; on a
    cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="crawlscope-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the shared folder for one run's output."""
    base = shared_dir(spark)
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists where Spark would read it: a path without a scheme is one
    of the default file system, which on a cluster isn't this machine's disk."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_work_path` named in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
