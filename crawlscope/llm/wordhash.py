"""Words and word windows of many texts at once, as numpy arrays.

The shingle and passage operators work on 64-bit hashes of words and of runs of
consecutive words. Hashing runs over the bytes of a whole Arrow batch instead of
over Python strings: a word's hash is a polynomial over its bytes, read off one
running sum, and a window's hash is a polynomial over its word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in slices of about this many bytes; the arrays of one slice
# take some 50 bytes of memory for each byte of text.
SLICE_BYTES = 1 << 18

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything in ASCII but digits and letters; bytes from 0x80 on belong to words.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not (chr(b).isdigit() or chr(b).isalpha()))

_BASE = 0x9E3779B97F4A7C15 | 3
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240601).integers(1 << 32, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (self._series(b, size) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out, dtype=np.uint64)


_BYTES, _WORDS, _SECOND = _Powers(_BASE), _Powers(0xD6E8FEB86659FD93), _Powers(0xA0761D6478BD642F)


@dataclass
class Words:
    """Words of consecutive texts. ``begin[i]:begin[i + 1]`` are those of text ``i``;
    ``start`` and ``end`` are byte positions in ``data``, where text ``i`` is
    ``data[text_at[i]:text_at[i + 1]]``."""

    data: np.ndarray
    text_at: np.ndarray
    begin: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begin) - 1), np.diff(self.begin))

    @property
    def last(self) -> np.ndarray:
        """For each word, the index after the last word of its text."""
        return np.repeat(self.begin[1:], np.diff(self.begin))

    def windows(self, n: int, second: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether its text has that many.
        ``second`` takes another polynomial, for a hash independent of the first."""
        return run_hash(self.hash, n, second), np.arange(len(self.hash)) + n <= self.last


def run_hash(values: np.ndarray, n: int, second: bool = False) -> np.ndarray:
    """Hash of ``values[i:i + n]`` for every ``i``; runs past the end are meaningless."""
    size = len(values)
    if size == 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values, second)
    stop = np.minimum(np.arange(size) + n, size)
    return range_hash(sums, np.arange(size), stop, second)


def prefix_sums(values: np.ndarray, second: bool = False) -> np.ndarray:
    up, _ = (_SECOND if second else _WORDS).to(len(values))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up, dtype=np.uint64)])


def range_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray, second: bool = False) -> np.ndarray:
    """Hash of the values from ``start`` to before ``stop``, equal for equal runs wherever they stand."""
    _, down = (_SECOND if second else _WORDS).to(len(sums))
    return mix((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``slice_bytes`` of text each, one row at least."""
    sizes = np.diff(_offsets(column))
    row, n = 0, len(column)
    ends = np.cumsum(sizes)
    while row < n:
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield row, min(stop, n)
        row = stop


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    offsets = column.buffers()[1]
    if offsets is None:
        return np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def split_words(column: pa.Array, separators: bytes = WHITESPACE, lower: bool = False, stem: int | None = None) -> Words:
    """Words of each text: runs of bytes outside ``separators``. A null text has none.
    ``lower`` turns A-Z into a-z, and no other letters. With ``stem``, hashes are those of
    the first so many bytes of each word."""
    if column.null_count:
        column = column.fill_null("")
    at = _offsets(column)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[at[0]:at[-1]] if buffer is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    table, is_word = _BYTE_VALUES.copy(), np.ones(256, bool)
    if lower:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    is_word[list(separators)] = False
    table[~is_word] = 0

    inside = np.concatenate([[False], is_word[data], [False]])
    # A text's first byte starts a word even if the text before ends in one.
    first = inside[1:-1] & ~inside[:-2]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    first[edges] = inside[1:-1][edges]
    final = inside[1:-1] & ~inside[2:]
    final[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(final) + 1

    up, down = _BYTES.to(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(table[data] * up[:len(data)], dtype=np.uint64)])
    hashed = end if stem is None else np.minimum(end, start + stem)
    hashes = mix((sums[hashed] - sums[start]) * down[start])
    return Words(data, at, np.searchsorted(start, at), start, end, hashes)


def _sliding(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``x[i:i + width]``, for every full window."""
    span = 1
    while 2 * span <= width:
        x = pick(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return pick(x[:-rest], x[rest:]) if rest else x


def minimisers(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors: word positions whose ``gram``-word hash is the smallest in some run of
    ``window`` words of the same text. Equal runs have the same anchors, wherever they
    stand, and every run of ``window`` words has one. Returns positions and hashes."""
    grams, _ = words.windows(gram)
    width, n = window - gram + 1, len(grams)
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _sliding(grams, width, np.minimum)
    whole = np.arange(len(least)) + window <= words.last[:len(least)]
    least = np.where(whole, least, np.uint64(0))
    pad = np.zeros(width - 1, np.uint64)
    most = _sliding(np.concatenate([pad, least, pad]), width, np.maximum)
    at = np.flatnonzero((most[:n] == grams) & (most[:n] > 0))
    return at, grams[at]
