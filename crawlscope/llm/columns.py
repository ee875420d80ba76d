"""Helpers for long column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often it is used.
    Spark would otherwise compute it anew for every element that a lambda in ``body`` visits."""
    return F.transform(F.array(value), body)[0]


def in_blocks(values: Column, size: int = 256) -> Column:
    """``values`` as consecutive arrays of at most ``size``; none of them is empty. A fold that adds to an
    array copies it each time, so long arrays are folded block by block."""
    starts = F.filter(F.sequence(F.lit(0), (F.size(values) / size).cast("int")), lambda b: b * size < F.size(values))
    return F.transform(starts, lambda b: F.slice(values, b * size + 1, size))


def running_totals(lengths: Column) -> Column:
    """For each of ``lengths`` its sum with all before it."""
    def summed(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + x)))

    def shifted(blocks: Column) -> Column:
        return bind(summed(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda before: F.flatten(
            F.transform(blocks, lambda b, i: F.transform(F.slice(b, 2, F.size(b)), lambda v: v + F.get(before, i)))))
    return bind(F.transform(bind(lengths, lambda values: in_blocks(values)), summed), shifted)
