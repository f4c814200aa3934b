"""SimHash near-duplicates, found through the anchors of a covering code."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, local_components
from riskframe.llm.text import pieces, split_words
from riskframe.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Members of one anchor that are compared in one task.
ANCHOR_ROWS = 20_000


def _majority(hashes: np.ndarray, owner_starts: np.ndarray) -> np.ndarray:
    """Per owner, the bits set in over half of its hashes.

    Sixteen-bit counters are added four to a word, over at most 65,535 hashes
    at a time, and longer owners add up their parts.
    """
    sizes = np.diff(owner_starts)
    filled = np.flatnonzero(sizes)
    out = np.zeros(len(sizes), np.uint64)
    if not len(filled):
        return out
    parts = (sizes[filled] + 65_534) // 65_535
    owner = np.repeat(np.arange(len(filled)), parts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    cuts = owner_starts[:-1][filled][owner] + within * 65_535
    first = np.flatnonzero(within == 0)
    lanes = np.uint64(0x0001000100010001)
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, cuts)
        for lane in range(4):
            count = np.add.reduceat((sums >> np.uint64(16 * lane)) & np.uint64(0xFFFF), first)
            over = 2 * count.astype(np.int64) > sizes[filled]
            out[filled[over]] |= np.uint64(1 << (16 * lane + shift))
    return out


def _text_fingerprints(text: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(pc.fill_null(text, "")))
    each = words.vocabulary.take(pa.array(words.codes))
    starts, counts = words.starts, words.counts
    n = max(len(each) - shingle_words + 1, 0)
    shingles = pc.binary_join_element_wise(
        *[each.slice(i, n) for i in range(shingle_words)], " ") if n else pa.array([], pa.string())
    inside = np.zeros(n, bool)
    sizes = np.maximum(counts - shingle_words + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    inside[np.repeat(starts[:-1] - offsets[:-1], sizes) + np.arange(offsets[-1])] = True
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles.filter(pa.array(inside)).to_pylist()),
                         np.uint64, int(offsets[-1]))
    out = _majority(hashes, offsets)
    for i in np.flatnonzero((counts > 0) & (counts < shingle_words)):
        out[i] = digest(" ".join(each.slice(starts[i], counts[i]).to_pylist()), SEED)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The 64-bit SimHash of every text: ``(doc_id, fingerprint long)``, one row per row.

    A bit is set if it is in over half of the hashes of the text's lower-cased
    word shingles. Shorter texts hash whole; a text without words, or null, gives 0.
    """
    def run(batches):
        for part in pieces(batches):
            prints = _text_fingerprints(part.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def covering_code(bits: int, seed: int = 7) -> np.ndarray:
    """The 2**bits words of a seeded linear code of length 64.

    Almost all linear codes cover the space about as well as one of their size
    can, so no fingerprint lies far from its nearest word.
    """
    rows = np.random.default_rng(seed).integers(0, 2**64, bits, dtype=np.uint64)
    words = np.zeros(1, np.uint64)
    for row in rows:
        words = np.concatenate([words, words ^ row])
    return words


def _to_anchors(prints: DataFrame, bits: int, max_bits: int) -> DataFrame:
    """Copy each fingerprint to every anchor within its covering radius plus ``max_bits``.

    The radius is the fingerprint's own distance to its nearest anchor, its
    home. Of two linked fingerprints take the one that lies nearer to its home:
    the other is at most ``max_bits`` further from that anchor, so it's copied there.
    """
    def run(batches):
        code = covering_code(bits)
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            nodes = batch.column("node").to_numpy(zero_copy_only=False)
            step = max(1, (1 << 22) // len(code))
            for at in range(0, len(values), step):
                part = values[at:at + step]
                far = np.bitwise_count(part[:, None] ^ code[None, :])
                home = far.argmin(axis=1)
                row, anchor = np.nonzero(far <= far.min(axis=1)[:, None] + np.uint8(max_bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(part[row].view(np.int64)), pa.array(nodes[at + row]),
                     pa.array(home[row] == anchor)], ["anchor", "fingerprint", "node", "home"])

    return prints.mapInArrow(run, "anchor long, fingerprint long, node long, home boolean")


def _anchor_links(max_bits: int):
    """Compare those at home with all members; the links returned are a spanning forest."""
    def run(table: pa.Table) -> pa.Table:
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        nodes = table.column("node").to_numpy()
        home = np.flatnonzero(table.column("home").to_numpy())
        labels = np.arange(len(values))
        step = max(1, (1 << 20) // len(values))
        for at in range(0, len(home), step):
            part = home[at:at + step]
            i, j = np.nonzero(np.bitwise_count(values[part][:, None] ^ values[None, :]) <= max_bits)
            labels = local_components(len(values), part[i], j, labels)
        tied = np.flatnonzero(labels != np.arange(len(values)))
        return pa.table({"a": nodes[tied], "b": nodes[labels[tied]]})

    return run


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                       anchor_rows: int = ANCHOR_ROWS) -> DataFrame:
    """Near-duplicate groups: ``(doc_id, fingerprint long, component_id)``, one row per row.

    Texts link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Equal
    fingerprints are compared once, whatever their number. The number of
    anchors grows with the square root of the distinct fingerprints, which
    balances the search for anchors and the comparisons below them; it has no
    influence on the result. An anchor with over ``anchor_rows`` members is
    shared out: its home members are dealt to several tasks, each of which
    sees all the others. Rows with a null ``doc_id`` get their fingerprint
    and a null component; repeated rows get equal ones.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    n = distinct.count()
    bits = min(20, max(4, round(math.log2(12 * max(n, 1)) / 2)))
    members = _to_anchors(distinct, bits, max_bits).checkpoint()
    parts = members.groupBy("anchor").agg(F.ceil(F.count("*") / anchor_rows).alias("parts"))
    dealt = (members.join(parts, "anchor")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("home", F.col("home") & (F.pmod(F.xxhash64("fingerprint"), "parts") == F.col("part"))))
    links = dealt.groupBy("anchor", "part").applyInArrow(_anchor_links(max_bits), "a long, b long")
    found = connected_components(links)
    groups = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """SimHash groups of all documents, with the fingerprint in hexadecimal."""
    found = simhash_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their near-duplicate group; rows without an id stay."""
    gone = simhash_components(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")
