"""Encode texts word by word, with every distinct word of a corpus encoded once.

Texts are cut into words in blocks. A block keeps, per text, the numbers of
its words in order, and sends each of its distinct words to a bucket chosen by
hash. A bucket encodes its distinct words once, whatever the number of blocks
that hold them, and returns their ids to each block, which puts the ids of
every text together by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import pieces
from riskframe.session import checkpoint_root

# Text bytes of one block; a longer text forms a block of its own.
BLOCK_BYTES = 16 << 20
ROWS = "block long, bucket int, doc_ids binary, counts binary, codes binary, words binary, sizes binary"

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
Encoder = Callable[[list[str]], list[list[int]]]


def packed(values: np.ndarray) -> bytes:
    """Compress integers byte plane by byte plane."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 3)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The integers of :func:`packed`."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices ``start ... start + size - 1`` of each pair, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _strings(data: bytes, sizes: bytes) -> pa.Array:
    lengths = unpacked(sizes, "<i4")
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(lengths), [
        None, pa.py_buffer(offsets), pa.py_buffer(zstandard.decompress(data))])


def _block_rows(block: int, parts: list, buckets: int) -> pa.RecordBatch:
    """One row with the texts of a block, and one for each bucket with the words that it's asked for.

    Words are numbered from the most frequent on, which keeps the texts small,
    and those met once come last, in order, so that 0 can stand for each of them.
    The first row has the bucket of every word in ``sizes``.
    """
    ids, counts, words = zip(*parts)
    coded = pa.chunked_array(words).unify_dictionaries()
    codes = np.concatenate([c.indices.to_numpy() for c in coded.chunks])
    uses = np.bincount(codes, minlength=len(coded.chunk(0).dictionary))
    order = np.argsort(-uses, kind="stable")
    vocabulary = coded.chunk(0).dictionary.take(pa.array(order))
    number = np.empty(len(order), "<u4")
    number[order] = np.where(uses[order] > 1, np.arange(1, len(order) + 1), 0)
    bucket = _buckets(vocabulary, buckets)
    ids = pa.chunked_array(ids)
    keys = np.stack([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy()])
    rows = [(block, None, packed(keys.ravel()), packed(np.concatenate(counts).astype("<i8")),
             packed(number[codes]), None, packed(bucket))]
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for i in range(buckets):
        chosen = vocabulary.take(pa.array(order[cuts[i]:cuts[i + 1]]))
        if len(chosen):
            sizes = pc.binary_length(chosen).to_numpy().astype("<i4")
            rows.append((block, i, None, None, None,
                         zstandard.compress("".join(chosen.to_pylist()).encode(), 3), packed(sizes)))
    names = [c.split()[0] for c in ROWS.split(", ")]
    kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _buckets(vocabulary: pa.Array, buckets: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) % buckets for w in vocabulary.to_pylist()),
                       "<u4", len(vocabulary))


def _to_blocks(split: Splitter, buckets: int, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]):
        block, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for part in pieces(batches, max_bytes=4 << 20):
            words, counts = split(part.column("text").fill_null(""))
            parts.append((part.column("doc_id"), counts, words.dictionary_encode()))
            size += part.column("text").nbytes
            if size >= block_bytes:
                yield _block_rows(block, parts, buckets)
                block, parts, size = block + 1, [], 0
                pa.default_memory_pool().release_unused()
        if parts:
            yield _block_rows(block, parts, buckets)

    return run


def _encode_bucket(encoder: Callable[[], Encoder]):
    """Encode each distinct word of a bucket once, and answer every block with its words' ids."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asked = pa.chunked_array([_strings(w, s).dictionary_encode() for w, s in zip(
            table.column("words").to_pylist(), table.column("sizes").to_pylist())]).unify_dictionaries()
        ids = encoder()(asked.chunk(0).dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), "<u4", int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        words, counts = [], []
        for chunk in asked.chunks:
            codes = chunk.indices.to_numpy()
            words.append(packed(flat[spread(starts[codes], sizes[codes])]))
            counts.append(packed(sizes[codes].astype("<i4")))
        nothing = pa.nulls(len(table), pa.binary())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "doc_ids": nothing,
                         "counts": nothing, "codes": nothing, "words": pa.array(words, pa.binary()),
                         "sizes": pa.array(counts, pa.binary())})

    return run


def _assemble(table: pa.Table) -> pa.Table:
    """The ids of every text of one block, by position."""
    rows = table.select(["bucket", "doc_ids", "counts", "codes", "words", "sizes"]).to_pylist()
    own = next(r for r in rows if r["bucket"] is None)
    answers = sorted((r for r in rows if r["bucket"] is not None), key=lambda r: r["bucket"])
    order = np.argsort(unpacked(own["sizes"], "<u4"), kind="stable")
    flat = np.concatenate([np.empty(0, "<u4"), *(unpacked(r["words"], "<u4") for r in answers)])
    lengths = np.concatenate([np.empty(0, "<i4"), *(unpacked(r["sizes"], "<i4") for r in answers)])
    starts, sizes = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    starts[order], sizes[order] = np.cumsum(lengths, dtype=np.int64) - lengths, lengths
    codes = unpacked(own["codes"], "<u4").astype(np.int64) - 1
    once = np.flatnonzero(codes < 0)
    codes[once] = len(order) - len(once) + np.arange(len(once))
    ends = np.concatenate([[0], np.cumsum(unpacked(own["counts"], "<i8"))])
    texts, at = [], 0
    while at < len(ends) - 1:  # some texts at a time, to keep the indices small
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + 300_000, side="right")) - 1)
        words = codes[ends[at]:ends[stop]]
        ids = flat[spread(starts[words], sizes[words])]
        offsets = 4 * np.concatenate([[0], np.cumsum(sizes[words])])[ends[at:stop + 1] - ends[at]]
        texts.append(pa.Array.from_buffers(pa.binary(), stop - at, [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]))
        at = stop
    keys, missing = unpacked(own["doc_ids"], "<i8").reshape(2, -1)
    return pa.table({"doc_id": pa.array(keys, mask=missing.astype(bool)), "ids": pa.chunked_array(texts, pa.binary())})


def encode_words(docs: DataFrame, split: Splitter, encoder: Callable[[], Encoder],
                 then: Callable[[pa.Table], pa.Table] | None = None, schema: str = "doc_id long, ids binary",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The token ids of every text: ``(doc_id, ids binary)``, one row per row.

    ``split`` cuts texts into words and counts them; ``encoder()`` returns a
    function from words to their ids. ``ids`` holds little-endian unsigned
    32-bit integers. A null text counts as empty. ``then`` turns the rows of a
    block into others, of ``schema``, before they leave the task.
    """
    def finish(table: pa.Table) -> pa.Table:
        encoded = _assemble(table)
        return then(encoded) if then else encoded

    spark = docs.sparkSession
    checkpoint_root(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _to_blocks(split, buckets, block_bytes), ROWS).checkpoint()
    answers = blocks.where("bucket is not null").groupBy("bucket").applyInArrow(_encode_bucket(encoder), ROWS)
    return blocks.where("bucket is null").union(answers).groupBy("block").applyInArrow(finish, schema)
