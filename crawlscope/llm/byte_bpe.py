"""Byte-level BPE: texts to token ids by a table of ranks, and back.

Spark splits the texts into words. Of each batch only the distinct words are encoded, all
side by side: every step merges, in each word, the pair of neighbours with the lowest rank,
until no word has a pair that the table knows.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlscope.llm.wordhash import text_slices

# Contractions, letters, numbers, other characters and white space, as the public rank
# files expect their words. Java's \\s knows ASCII only, hence the Unicode property.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
                r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
# Words encoded in one go, and bytes from which a word is encoded by itself.
WORDS_AT_ONCE, LONG_WORD = 1 << 18, 256
_NONE = np.iinfo(np.int32).max


class Ranks:
    """A vocabulary of byte strings, each named by its rank, and the merges it implies."""

    def __init__(self, pieces: dict[bytes, int]):
        names = sorted(pieces, key=pieces.get)
        self.ids = np.array([pieces[p] for p in names], np.int32)
        self.pieces = pa.array(names, pa.binary())
        self.byte = np.array([pieces[bytes([b])] for b in range(256)], np.int32)
        merges = {(pieces[p[:k]], pieces[p[k:]]): rank for p, rank in pieces.items()
                  for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces}
        keys = np.array([a << 32 | b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.merged = keys[order], np.array(list(merges.values()), np.int32)[order]

    @classmethod
    def read(cls, path: str) -> Ranks:
        """From a file with a base64 piece and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), max(len(self.pairs) - 1, 0))
        return np.where(self.pairs[at] == key, self.merged[at], _NONE) if len(self.pairs) else np.full(len(key), _NONE)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each word."""
        whole = pc.index_in(words, self.pieces)
        known = pc.is_valid(whole).to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        parts = [(np.flatnonzero(known), self.ids[whole.drop_null().to_numpy()])]
        for k in np.flatnonzero(~known & (sizes > LONG_WORD)):
            ids = self._encode_long(self.byte[data[at[k]:at[k + 1]]].tolist())
            parts.append((np.full(len(ids), k), np.array(ids, np.int32)))
        rest = np.repeat(~known & (sizes <= LONG_WORD), sizes)
        parts += self._encode_short(np.repeat(np.arange(len(words)), sizes)[rest], self.byte[data[rest]])
        word, ids = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(words))

    def _encode_short(self, word: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rank = self._ranks(word, ids)
        while len(ids):
            begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(begin, len(word)))
            least = np.minimum.reduceat(rank, begin)
            going = np.repeat(least < _NONE, length)
            yield word[~going], ids[~going]
            at = np.flatnonzero(going & (rank == np.repeat(least, length)))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at
            ids, rank = ids.copy(), rank.copy()
            ids[at] = rank[at]
            going[at + 1] = False
            place = np.cumsum(going)[at] - 1
            word, ids, rank = word[going], ids[going], rank[going]
            for i in (place, place[place > 0] - 1):
                after = np.minimum(i + 1, len(ids) - 1)
                rank[i] = np.where((word[i] == word[after]) & (after > i), self.of_pairs(ids[i], ids[after]), _NONE)

    def _ranks(self, word: np.ndarray, ids: np.ndarray) -> np.ndarray:
        rank = np.full(len(ids), _NONE, np.int32)
        same = np.flatnonzero(word[1:] == word[:-1])
        rank[same] = self.of_pairs(ids[same], ids[same + 1])
        return rank

    def _encode_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long word, with its pairs in a heap."""
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.of_pairs(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(ranks) if rank < _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n:
                    rank = int(self.of_pairs(np.array([ids[a]]), np.array([ids[b]]))[0])
                    if rank < _NONE:
                        heapq.heappush(heap, (rank, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and where each id's piece begins, with the end of the last."""
        entry = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        if not np.array_equal(self.ids[entry], ids):
            raise ValueError("token id outside the vocabulary")
        at = np.frombuffer(self.pieces.buffers()[1], np.int32)[:len(self.pieces) + 1]
        data = np.frombuffer(self.pieces.buffers()[2], np.uint8)
        length = (at[1:] - at[:-1])[entry].astype(np.int64)
        to = np.concatenate([[0], np.cumsum(length)])
        return data[np.repeat(at[entry] - to[:-1], length) + np.arange(to[-1])], to


def ranks_in(path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> Ranks:
    """The rank file ``name`` of a folder, by default the one that TOKENIZER_DIR names."""
    return Ranks.read(os.path.join(path or os.environ["TOKENIZER_DIR"], name))


def _rows(words: pa.ListArray) -> Iterator[tuple[int, int]]:
    """Row ranges of about WORDS_AT_ONCE words."""
    ends = words.offsets.to_numpy().astype(np.int64)
    row = 0
    while row < len(words):
        stop = int(np.searchsorted(ends, ends[row] + WORDS_AT_ONCE, side="right")) - 1
        stop = min(max(stop, row + 1), len(words))
        yield row, stop
        row = stop


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def encode(docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each document, without special tokens.

    Returns one row for each input row: the id column, ``n_tokens`` and ``ids``, the ids as
    little-endian unsigned 32-bit integers in a row. A null text counts as an empty one and
    has no tokens. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for row, stop in _rows(batch.column(1)):
                lists = batch.column(1).slice(row, stop - row)
                words = lists.flatten().dictionary_encode()
                ids, counts = table.encode_words(words.dictionary.cast(pa.binary()))
                begin = np.cumsum(counts) - counts
                entry = words.indices.to_numpy()
                length = counts[entry]
                to = np.concatenate([[0], np.cumsum(length)])
                out = ids[np.repeat(begin[entry] - to[:-1], length) + np.arange(to[-1])]
                at = lists.offsets.to_numpy().astype(np.int64)
                ends = to[at - at[0]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(np.diff(ends)), _binary(out.astype("<u4"), 4 * ends[1:])],
                    ["id", "n_tokens", "ids"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    split = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)).alias("words"))
    schema = split.select("id", F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).schema
    return split.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: Ranks, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with one more column: the bytes that its token ids stand for, the pieces
    joined in order. Null ids give null. An id outside the vocabulary is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for row, stop in text_slices(batch[ids_col]):
                part = batch.slice(row, stop - row)
                packed = part[ids_col]
                sizes = pc.fill_null(pc.binary_length(packed), 0).to_numpy(zero_copy_only=False) // 4
                data, begin = table.decode(np.frombuffer(b"".join(packed.drop_null().to_pylist()), "<u4").astype(np.int32))
                out = pc.if_else(packed.is_valid(), _binary(data, begin[np.cumsum(sizes)]), None)
                yield pa.RecordBatch.from_arrays([*part.columns, out], [*part.schema.names, bytes_col])

    schema = encoded.withColumn(bytes_col, F.lit(b"")).schema
    return encoded.mapInArrow(run, schema)
