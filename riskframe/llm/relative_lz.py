"""Repeated passages across documents, by parsing each text relative to an index of the others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import mixed, pieces, put_back, rolling, set_aside, split_words, whole_groups

FACTOR_WORDS = 20
ANCHOR_WORDS = 6
# Blocks have names of 40 bits: enough to keep them apart, and shorter to send than whole hashes.
BLOCK_MASK = (1 << 40) - 1

PHRASES = "block long, doc_id long, start long, phrase binary, factor binary"
FACTORS = "doc_id long, start long, length long, source_doc long, source_start long"
_FACTOR = np.dtype([("length", "<i8"), ("source_doc", "<i8"), ("source_start", "<i8")])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _factors(doc: np.ndarray, start: np.ndarray, source_doc: np.ndarray, source_start: np.ndarray, words: int):
    """Join windows that copy consecutive words of one source into factors.

    The windows come ordered by document and start. Returns the first window
    of each factor and the factor's length in words.
    """
    same = ((np.diff(doc) == 0) & (np.diff(start) == 1)
            & (np.diff(source_doc) == 0) & (np.diff(source_start) == 1))
    first = np.flatnonzero(np.r_[True, ~same]) if len(doc) else np.empty(0, np.int64)
    return first, np.diff(np.r_[first, len(doc)]) + words - 1


def _phrases(part: pa.RecordBatch, words: int, anchor_words: int) -> pa.RecordBatch:
    """Parse a batch of texts against itself, and cut what's left into phrases for the index.

    A window of ``words`` words belongs to the index block named by the
    smallest hash among its runs of ``anchor_words`` words, so equal windows
    meet in one block, and a phrase of consecutive windows goes there together.
    """
    part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))
    ids = part.column("doc_id").to_numpy()
    split = split_words(part.column("text"))
    hashes = split.hashes()
    window = rolling(hashes, words)
    n = len(window)
    text = np.repeat(np.arange(len(ids)), split.counts)[:n]
    whole = np.arange(n) + words <= split.starts[1:][text]
    block = _sliding_min(rolling(hashes, anchor_words), words - anchor_words + 1)[whole].view(np.int64)
    window, text = window[whole], text[whole]
    doc, start = ids[text], np.flatnonzero(whole) - split.starts[text]

    order = np.argsort(window, kind="stable")
    new = np.r_[True, np.diff(window[order]) != 0] if len(order) else np.empty(0, bool)
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    fresh = first == np.arange(len(first))
    copied = np.flatnonzero(~fresh & ((doc[first] != doc) | (start[first] != start)))
    at, lengths = _factors(doc[copied], start[copied], doc[first[copied]], start[first[copied]], words)
    found = np.empty(len(at), _FACTOR)
    source = first[copied[at]]
    found["length"], found["source_doc"], found["source_start"] = lengths, doc[source], start[source]

    fresh = np.flatnonzero(fresh)
    cut = np.r_[True, (np.diff(fresh) != 1) | (np.diff(block[fresh]) != 0) | (np.diff(text[fresh]) != 0)] if len(
        fresh) else np.empty(0, bool)
    head = fresh[cut]
    # A block can hold millions of windows, so all 64 bits are needed to tell them apart.
    hashes = window[fresh].astype("<u8")
    offsets = np.r_[np.flatnonzero(cut), len(fresh)].astype(np.int32) * 8
    phrases = pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
    factors = pa.Array.from_buffers(pa.binary(), len(at), [
        None, pa.py_buffer(np.arange(len(at) + 1, dtype=np.int32) * _FACTOR.itemsize), pa.py_buffer(found)])
    where = copied[at]
    spread = mixed((doc[where] * 31 + start[where]).astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(np.r_[block[head], spread] & BLOCK_MASK), pa.array(np.r_[doc[head], doc[where]]),
        pa.array(np.r_[start[head], start[where]]),
        pa.concat_arrays([phrases, pa.nulls(len(at), pa.binary())]),
        pa.concat_arrays([pa.nulls(len(head), pa.binary()), factors])],
        ["block", "doc_id", "start", "phrase", "factor"])


def _parse_blocks(table: pa.Table, words: int) -> pa.RecordBatch:
    """Factor the phrases of whole index blocks against the earliest text that holds them."""
    table = table.combine_chunks()
    block = table.column("block").to_numpy()
    doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
    done = np.flatnonzero(table.column("phrase").is_null().to_numpy())
    found = np.frombuffer(b"".join(table.column("factor").take(pa.array(done)).to_pylist()), _FACTOR)

    shared = np.r_[False, np.diff(block) == 0]
    shared |= np.r_[shared[1:], False]
    shared[done] = False
    rows = np.flatnonzero(shared)
    rows = rows[np.lexsort((start[rows], doc[rows]))]
    blobs = table.column("phrase").take(pa.array(rows)).to_pylist()
    sizes = np.fromiter((len(x) // 8 for x in blobs), np.int64, len(blobs))
    keys = np.frombuffer(b"".join(blobs), "<u8")
    wdoc = np.repeat(doc[rows], sizes)
    wstart = np.repeat(start[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(keys))
    order = np.argsort(keys, kind="stable")
    new = np.r_[True, np.diff(keys[order]) != 0] if len(order) else np.empty(0, bool)
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    copied = np.flatnonzero((wdoc[first] != wdoc) | (wstart[first] != wstart))
    source = first[copied]
    at, lengths = _factors(wdoc[copied], wstart[copied], wdoc[source], wstart[source], words)
    where, source = copied[at], source[at]
    return pa.RecordBatch.from_arrays([pa.array(np.r_[x, y]) for x, y in (
        (wdoc[where], doc[done]), (wstart[where], start[done]), (lengths, found["length"]),
        (wdoc[source], found["source_doc"]), (wstart[source], found["source_start"]))],
        ["doc_id", "start", "length", "source_doc", "source_start"])


def duplicate_factors(docs: DataFrame, factor_words: int = FACTOR_WORDS,
                      anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Every passage of ``factor_words`` or more words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further up in
    the same one. Returns the factors of a relative Lempel-Ziv parse:
    ``(doc_id, start, length, source_doc, source_start)``, in words. The index
    is spread over blocks, and a text is parsed against every block that can
    hold a copy of it. Factors overlap by ``factor_words - 1`` words where a
    text changes from one block or source to the next, so no window across
    such a boundary is missed.

    Passages repeated within one batch of texts are factored right there, so a
    passage that a third of all documents share reaches its block once per
    batch. Documents without an id are left out; rows that repeat an id are
    taken for the same document.
    """
    def cut(batches):
        for part in pieces(batches):
            yield _phrases(part, factor_words, anchor_words)

    def parse(batches):
        for table in whole_groups(batches, "block"):
            yield _parse_blocks(table, factor_words)

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return (texts.mapInArrow(cut, PHRASES).repartition("block").sortWithinPartitions("block")
            .mapInArrow(parse, FACTORS))


def _cut_words(text: str | None, spans: list[tuple[int, int]]) -> tuple[str, int, int]:
    words = (text or "").encode().split()
    kept = np.ones(len(words), bool)
    for start, length in spans:
        kept[start:start + length] = False
    left = [words[i] for i in np.flatnonzero(kept)] if spans else words
    return b" ".join(left).decode(), len(words), len(words) - len(left)


def remove_duplicate_passages(docs: DataFrame, factor_words: int = FACTOR_WORDS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed`` added.

    ``kept_text`` holds the words outside :func:`duplicate_factors`, joined by
    one space; null texts give an empty one. Columns that have these names
    already are replaced.
    """
    docs = docs.drop("kept_text", "n_words", "n_removed")
    spans = duplicate_factors(docs, factor_words).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))
    added = [("kept_text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]
    names = [f"_{i}" for i in range(len(docs.columns))]
    own = docs.toDF(*names)
    key, text = (names[docs.columns.index(c)] for c in ("doc_id", "text"))

    def cut(batches):
        for part in pieces(batches, text):
            spans = zip(part.column("starts").to_pylist(), part.column("lengths").to_pylist())
            rows = [_cut_words(t, list(zip(s or (), n or ())))
                    for t, (s, n) in zip(part.column(text).to_pylist(), spans)]
            new = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(added)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *new],
                                             [*names, *(c for c, _ in added)])

    schema = own.withColumns({"kept_text": F.lit(""), "n_words": F.lit(0).cast("long"),
                              "n_removed": F.lit(0).cast("long")}).schema
    joined = own.join(spans, own[key] == spans["doc_id"], "left").drop("doc_id")
    return joined.mapInArrow(cut, schema).toDF(*docs.columns, *(c for c, _ in added))


def passage_report(spark, sf_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 20 words are removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_duplicate_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def drop_duplicate_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages; texts that hold none stay as they are."""
    cut = remove_duplicate_passages(set_aside(docs))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return put_back(cut, docs, text)
