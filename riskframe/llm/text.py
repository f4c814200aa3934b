"""Columnar text helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text bytes that a task works on at once; a longer text forms a piece of its own.
PIECE_BYTES = 8 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds at most ``max_bytes``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """The words of many texts: ``vocabulary[codes]``, ``counts`` of them per text."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @property
    def starts(self) -> np.ndarray:
        """First word of each text, and the end of the last."""
        return np.concatenate([[0], np.cumsum(self.counts, dtype=np.int64)])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word; each distinct word is hashed once."""
        each = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in self.vocabulary.to_pylist()),
                           np.uint64, len(self.vocabulary))
        return each[self.codes]


def split_words(text: pa.Array) -> Words:
    """Split at runs of ASCII white space (space and 0x09 to 0x0D); null holds no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    flat = lists.flatten()
    owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    filled = pc.greater(pc.binary_length(flat), 0)
    counts = np.bincount(owner[filled.to_numpy(zero_copy_only=False)], minlength=len(text))
    coded = flat.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), counts, coded.dictionary)


def rolling(hashes: np.ndarray, width: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every run of ``width`` hashes, in order; the result is ``width - 1`` shorter.

    Runs of 1, 2, 4, ... are joined by doubling, so the cost grows with log(width).
    """
    def power(n: int) -> np.uint64:
        return np.uint64(pow(multiplier, n, 1 << 64))

    done, length, part, size = None, 0, hashes, 1
    while True:
        if width & size:
            if done is None:
                done, length = part, size
            else:
                n = len(hashes) - length - size + 1
                if n <= 0:
                    return np.empty(0, np.uint64)
                done = done[:n] * power(size) + part[length:length + n]
                length += size
        if length == width:
            return mixed(done)
        n = len(part) - size
        if n <= 0:
            return np.empty(0, np.uint64)
        part = part[:n] * power(size) + part[size:size + n]
        size *= 2


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, min_rows: int = 200_000) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows of a key come in the same table."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < min_rows:
            continue
        keys = batch.column(key)
        if pc.not_equal(keys[0], keys[-1]).as_py():
            cut = int(pc.index(keys, keys[-1]).as_py())
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held, rows = [batch.slice(cut)], batch.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in ``rest``, where no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def put_back(changed: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` again, with a new ``text`` and its length in ``n_chars``."""
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*(new.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))
