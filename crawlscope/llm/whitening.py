"""Whitened embeddings: the strongest components of their covariance, each scaled to variance 1.

The components are found by subspace iteration. Each pass over the vectors multiplies their
covariance with a narrow block of directions; the covariance itself is never built. A polynomial
of several such products, by the recurrence of Chebyshev, shrinks the directions of the unwanted
small eigenvalues in the block. QR and a Rayleigh-Ritz step then tell the components apart, until
what is left of each one's eigenvalue equation is no more than rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.staging import staged

# Entries are kept as whole multiples of 1 / SCALE: their sums are exact in any order of the rows.
SCALE = 64
# Products per polynomial, and the eigenvalue equation's largest error for a component, as a part
# of the largest eigenvalue. Where sums over many rows round more than that, a component is also
# good once its error is below ROUGH and no longer halves.
DEGREE, ERROR, ROUGH = 8, 1e-14, 1e-11
MOST_ROUNDS = 200
LANCZOS_STEPS = 10
# A component with less than this part of the largest eigenvalue is rounding.
NOTHING = 1e-12


@dataclass
class Whitening:
    """``components`` has a unit column for each of the ``variances``, in falling order. ``sums`` are
    those of the ``n`` fitted vectors, and ``total`` is the variance in all dimensions."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total


def fixed_point(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``(id, x)`` of the usable rows, each entry of x the whole number below ``scale`` times the
    vector's. Rows are left out whose vector is null or has null, infinite or NaN entries, or
    another length than most (of equally frequent lengths, the greatest counts)."""
    def finite(c: Column) -> Column:
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(vector.isNotNull() & F.forall(vector, finite) & (F.size(vector) > 0)).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda c: F.floor(c * scale).cast("long")).alias("x"))
    rows = staged(rows, "fixed-point-vectors")
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (size["size"] if size else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _added(vectors: DataFrame, part, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of ``part(x)`` over batches x of vectors, added up by Spark entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = part(_matrix(batch))
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"])

    sums = vectors.select("x").mapInArrow(run, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(int(np.prod(shape)), np.int64 if kind == "long" else float)
    out[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return out.reshape(shape)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean. The difference is taken in whole numbers, so that it is exact."""
    return (n * x - sums) / n


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """The strongest ``components`` of the vectors ``(id, x)``, or as many as have any variance."""
    first = vectors.select(F.size("x")).first()
    size = first[0] if first else 0
    sums = _added(vectors, lambda x: np.append(x.sum(axis=0), len(x)), (size + 1,), "long")
    n, sums = int(sums[-1]), sums[:-1]
    if n == 0:
        return Whitening(0, sums, np.zeros((size, 0)), np.zeros(0), 0.0)

    def product(block: np.ndarray) -> np.ndarray:
        """Covariance times ``block``, by one pass over the vectors."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, n, sums)
            return centred.T @ (centred @ block)
        return _added(vectors, part, block.shape, "double") / n

    total = float(_added(vectors, lambda x: (_centred(x, n, sums) ** 2).sum(axis=0), (size,), "double").sum()) / n
    wanted = min(components, size)
    # Spare directions make the gap wide between wanted eigenvalues and those that are filtered out.
    width = min(size, wanted + max(8, wanted // 2))
    block = np.linalg.qr(np.random.default_rng(11).normal(size=(size, width)))[0]
    before, least = np.inf, None
    for _ in range(MOST_ROUNDS):
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        error = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / max(values[0], np.finfo(float).tiny)
        if error <= ERROR or (error <= ROUGH and error > before / 2):
            break
        before = error
        if least is None:
            least = _least_eigenvalue(product, size)
        block = np.linalg.qr(_filtered(product, block, image, least, max(values[-1], least + NOTHING * values[0])))[0]
    else:
        raise ArithmeticError(f"components not found in {MOST_ROUNDS} rounds, error {error}")
    kept = int((values[:wanted] > NOTHING * values[0]).sum()) if values[0] > 0 else 0
    model = Whitening(n, sums, block[:, :kept], values[:kept], total)
    if kept:
        scaled = model.components / np.sqrt(model.variances)
        model.identity_error = float(np.abs(scaled.T @ product(scaled) - np.eye(kept)).max())
    return model


def _least_eigenvalue(product, size: int) -> float:
    """A lower bound of the covariance's eigenvalues, from a few steps of Lanczos."""
    basis, images = np.zeros((size, 0)), np.zeros((size, 0))
    rest = np.random.default_rng(12).normal(size=size)
    for _ in range(LANCZOS_STEPS):
        basis = np.column_stack([basis, rest / np.linalg.norm(rest)])
        images = np.column_stack([images, product(basis[:, -1:])])
        # Twice, as rounding leaves some of the basis in what should be orthogonal to it.
        rest = images[:, -1] - basis @ (basis.T @ images[:, -1])
        rest -= basis @ (basis.T @ rest)
        if np.linalg.norm(rest) <= NOTHING * np.linalg.norm(images):
            break
    return max(0.0, float(np.linalg.eigvalsh(basis.T @ images)[0] - np.linalg.norm(rest)))


def _filtered(product, block: np.ndarray, image: np.ndarray, least: float, unwanted: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small for eigenvalues from ``least``
    to ``unwanted``, and growing fast above. ``image`` is the covariance times ``block``. Each column
    is scaled anew in every step, with the one before, as its length means nothing."""
    middle, half = (unwanted + least) / 2, (unwanted - least) / 2
    last, now = block, (image - middle * block) / half
    for _ in range(DEGREE - 1):
        last, now = now, 2 * (product(now) - middle * now) / half - last
        length = np.linalg.norm(now, axis=0)
        last, now = last / length, now / length
    return now


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(id, deviation, whitened)`` of each vector ``(id, x)``: the exact sum over its dimensions of
    (n x - sum)², and its place on each component, which over the fitted vectors has mean 0 and
    variance 1, and no correlation with another."""
    scaled = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                far = model.n * x - model.sums
                # Squares of whole numbers in two parts, as their sum may exceed 64 bits.
                high, low = far >> 24, far & 0xFFFFFF
                parts = [(high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1)]
                places = _centred(x, model.n, model.sums) @ scaled
                offsets = np.arange(len(x) + 1, dtype=np.int32) * places.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(places.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, parts), lists],
                                                 ["id", "high", "middle", "low", "whitened"])

    schema = vectors.select("id", *(F.lit(0).cast("long").alias(c) for c in ("high", "middle", "low")),
                            F.array(F.lit(0.0)).alias("whitened")).schema
    deviation = F.expr("cast(high AS decimal(20)) * 281474976710656 + cast(middle AS decimal(20)) * 33554432 + low")
    return vectors.mapInArrow(run, schema).select("id", deviation.cast("decimal(38,0)").alias("deviation"), "whitened")


def whitened_embeddings(embeddings: DataFrame, components: int = 32, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> tuple[DataFrame, Whitening]:
    """Each usable row's id column, ``deviation`` and ``whitened`` (see :func:`whiten`), and the fitted model.

    Rows are left out as :func:`fixed_point` says. Components without variance don't exist: equal
    vectors, or a single one, give empty lists. Repeated rows count as often as they stand there;
    ids may be null or shared. Other columns are ignored.
    """
    vectors = fixed_point(embeddings, id_col, vector_col)
    model = fit(vectors, components)
    return whiten(vectors, model).withColumnRenamed("id", id_col), model
