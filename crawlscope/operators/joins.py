"""Join helpers: broadcast a side only behind a size check, and deal out the pairs of frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows and bytes a broadcast side may hold. Sides above either bound are joined
# with a shuffle join instead; AQE may still turn that into a broadcast at run
# time from measured sizes.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Rows of each side that are paired in one block, and pairs that a task makes one after another.
BLOCK_ROWS = 1000
TASK_PAIRS = 10_000_000


def side_size(df: DataFrame, max_rows: int) -> tuple[int, int]:
    """``(rows, bytes)`` of ``df``, counting at most ``max_rows + 1`` rows; bytes are
    the length of each row as JSON text, a close stand-in for its broadcast size."""
    row_text = F.length(F.to_json(F.struct(*[df[c] for c in df.columns])))
    probe = (df.limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_text), F.lit(0)).alias("b"))
             .first())
    return int(probe["n"]), int(probe["b"])


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows and
    about ``max_bytes`` bytes.

    The check runs only over the (small, filtered) side itself; ``limit`` stops it
    early when the side is large, so it costs at most ``max_rows + 1`` rows.
    """
    rows, size = side_size(df, max_rows)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def join_in_blocks(left: DataFrame, right: DataFrame, on: list[str], block_rows: int = BLOCK_ROWS,
                   task_pairs: int = TASK_PAIRS) -> tuple[DataFrame, int]:
    """The inner join of both sides on ``on``, for keys with many rows on each side, and its number of tasks.

    A key's pairs grow with the square of its rows, and a plain join makes all of them in one
    task. Here the rows of a frequent key are cut into blocks on each side, and each two blocks
    meet in a task of their own. The number of tasks grows with the pairs."""
    sizes = (left.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
             .join(right.groupBy(*on).agg(F.count(F.lit(1)).alias("_m")), on).checkpoint())
    pairs = sizes.agg(F.sum(F.col("_n") * F.col("_m"))).first()[0] or 0
    tasks = max(int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), pairs // task_pairs + 1)
    frequent = broadcast_if_small(sizes.where(F.greatest("_n", "_m") > block_rows).select(
        *on, F.ceil(F.col("_n") / block_rows).alias("_rows"), F.ceil(F.col("_m") / block_rows).alias("_columns")))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """``side`` with the block of each row, once for each block of the other side."""
        block = F.pmod(F.xxhash64(*side.columns), F.coalesce(own, F.lit(1)))
        return (side.join(frequent, on, "left")
                .select(*side.columns, block.alias(f"{own}_at"),
                        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1)).alias(f"{other}_at"))
                .repartition(tasks, *on, "_rows_at", "_columns_at"))

    joined = dealt(left, "_rows", "_columns").join(dealt(right, "_columns", "_rows"), [*on, "_rows_at", "_columns_at"])
    return joined.drop("_rows_at", "_columns_at"), tasks
