"""Pack tokenised documents into sequences of fixed length with as little waste as possible."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from riskframe.llm.text import pieces, split_words
from riskframe.llm.vocabulary import packed, spread, unpacked
from riskframe.session import checkpoint_root

CAPACITY = 4096
END_ID = 1
# Pieces that are packed together.
GROUP_PIECES = 5_000
# Sequences that are emptier than this are packed again, with those of other groups.
FULL_SHARE = 0.99
# Text bytes that a task tokenises at once, and parts of words that a Python process remembers.
BATCH_BYTES = 8 << 20
MAX_KNOWN_PARTS = 2_000_000
# Latin letters, digits and signs that no normalisation changes, but for their case.
PLAIN_WORD = r"^[!-~\x{A1}-\x{12F}\x{131}-\x{24F}]*$"

PIECES = "doc_id long, piece int, start long, length long, ids binary"
PLACED = f"{PIECES}, sequence_id long, offset long"


class WordEncoder:
    """Token ids of texts, for a tokenizer that drops white space and marks the end of words.

    Plain words are cut as the tokenizer would: into runs of letters, digits
    and signs, in lower case. Many words share those parts, and each of them is
    encoded once. Words with other characters are left to the tokenizer.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.coder = Tokenizer.from_str(model)
        self.coder.encode_special_tokens = True
        settings = json.loads(model)
        self.pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # The same merges, for parts that need no further change.
        self.part_coder = Tokenizer(self.coder.model)
        self.part_coder.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.is_last = np.zeros(self.coder.get_vocab_size(), bool)
        suffix = settings["model"]["end_of_word_suffix"]
        self.is_last[[i for token, i in settings["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _add(self, parts: pa.Array, encoded: list[list[int]], sizes: np.ndarray | None = None) -> None:
        ids = np.concatenate([np.empty(0, "<u4"), *(np.array(x, "<u4") for x in encoded)])
        if sizes is None:
            sizes = np.diff(np.flatnonzero(self.is_last[ids]) + 1, prepend=0)
        self.known = pa.concat_arrays([self.known, parts])
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _learn(self, parts: pa.Array) -> None:
        plain = pc.match_substring_regex(parts, PLAIN_WORD)
        common, others = parts.filter(plain), parts.filter(pc.invert(plain))
        lines = pa.ListArray.from_arrays(pa.array([*range(0, len(common), 1_000), len(common)], pa.int32()), common)
        joined = pc.binary_join(lines, " ").to_pylist()
        self._add(common, [e.ids for e in self.part_coder.encode_batch_fast(joined, add_special_tokens=False)])
        for at in range(0, len(others), 10_000):
            some = others.slice(at, 10_000)
            encoded = [e.ids for e in self.coder.encode_batch_fast(some.to_pylist(), add_special_tokens=False)]
            self._add(some, encoded, np.array([len(x) for x in encoded], np.int64))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        words = split_words(texts)
        cut = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), self.pattern, r"\0 ")
        plain = pc.match_substring_regex(words.vocabulary, PLAIN_WORD)
        parts = split_words(pc.if_else(plain, cut, words.vocabulary))
        if len(self.known) + len(parts.vocabulary) > MAX_KNOWN_PARTS:
            self._forget()
        number = pc.index_in(parts.vocabulary, self.known)
        if number.null_count:
            self._learn(parts.vocabulary.filter(number.is_null()))
            number = pc.index_in(parts.vocabulary, self.known)
        number = number.to_numpy(zero_copy_only=False).astype(np.int64)[parts.codes]
        sizes = self.ends[number + 1] - self.ends[number]
        ids = self.ids[spread(self.ends[number], sizes)]
        word_ends = np.r_[0, np.cumsum(sizes)][parts.starts]
        sizes = np.diff(word_ends)[words.codes]
        ends = np.r_[0, np.cumsum(sizes)][words.starts[1:]]
        return ids[spread(word_ends[words.codes], sizes)], ends


@functools.lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of this Python process: tasks that follow each other in it share what was encoded."""
    return WordEncoder(model)


def _cut(doc_ids: list, ids: np.ndarray, ends: np.ndarray, capacity: int, end_id: int) -> Iterator[tuple]:
    """Pieces of at most ``capacity`` tokens; every document ends with ``end_id``."""
    start = 0
    for doc, end in zip(doc_ids, ends.tolist()):
        own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
        for piece, at in enumerate(range(0, len(own), capacity)):
            part = own[at:at + capacity]
            yield doc, piece, at, len(part), part.tobytes()
        start = end


class Bins:
    """Bins of one capacity, with the lengths they hold and a bit set of the free space there is."""

    def __init__(self, capacity: int):
        self.capacity, self.fill, self.items = capacity, [], []
        self.by_free: dict[int, set[int]] = {}
        self.free = 0

    def _list(self, b: int) -> None:
        space = self.capacity - self.fill[b]
        self.by_free.setdefault(space, set()).add(b)
        self.free |= 1 << space

    def _unlist(self, b: int) -> None:
        space = self.capacity - self.fill[b]
        self.by_free[space].discard(b)
        if not self.by_free[space]:
            self.free &= ~(1 << space)

    def tightest(self, length: int) -> int | None:
        """The bin with the least space that still takes ``length``."""
        fits = self.free >> length
        return min(self.by_free[length + (fits & -fits).bit_length() - 1]) if fits else None

    def place(self, item: int, length: int, b: int | None) -> None:
        if b is None:
            b = len(self.fill)
            self.fill.append(0)
            self.items.append([])
        else:
            self._unlist(b)
        self.fill[b] += length
        self.items[b].append(item)
        self._list(b)

    def exchange(self, a: int, out: list[int], b: int, back: list[int], lengths: list[int]) -> None:
        """Move items ``out`` from bin ``a`` to ``b``, and ``back`` from ``b`` to ``a``."""
        self._unlist(a)
        self._unlist(b)
        change = sum(lengths[i] for i in out) - sum(lengths[i] for i in back)
        self.items[a] = [i for i in self.items[a] if i not in out] + back
        self.items[b] = [i for i in self.items[b] if i not in back] + out
        self.fill[a] -= change
        self.fill[b] += change
        self._list(a)
        self._list(b)


def _offers(items: list[int], lengths: list[int]) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Sizes of one or two items of a bin, how many items each takes, and which.

    Items of equal length are interchangeable, so two of each length are enough.
    """
    by_length: dict[int, list[int]] = {}
    for i in items:
        same = by_length.setdefault(lengths[i], [])
        if len(same) < 2:
            same.append(i)
    chosen = [i for same in by_length.values() for i in same]
    size = np.array([lengths[i] for i in chosen])
    a, b = np.triu_indices(len(chosen), 1)
    which = [[i] for i in chosen] + [[chosen[x], chosen[y]] for x, y in zip(a, b)]
    return np.r_[size, size[a] + size[b]], np.r_[np.ones(len(size), int), np.full(len(a), 2)], which


def _best_exchange(bins: Bins, donor: int, target: int, lengths: list[int]) -> tuple[int, list[int], list[int]]:
    """The move or exchange that brings most tokens from ``donor`` into the free space of ``target``.

    One or two items for none, one for one, two for one and one for two are tried.
    """
    space = bins.capacity - bins.fill[target]
    out_size, out_count, out = _offers(bins.items[donor], lengths)
    back_size, back_count, back = _offers(bins.items[target], lengths)
    back_size, back_count, back = np.r_[0, back_size], np.r_[0, back_count], [[], *back]
    best = (0, [], [])
    for most, backs in ((2, back_count < 2), (1, back_count == 2)):
        mine, theirs = np.flatnonzero(out_count <= most), np.flatnonzero(backs)
        mine = mine[np.argsort(out_size[mine], kind="stable")]
        at = np.searchsorted(out_size[mine], back_size[theirs] + space, side="right") - 1
        gain = np.where(at >= 0, out_size[mine[at]] - back_size[theirs], 0)
        if len(gain) and gain.max() > best[0]:
            k = int(gain.argmax())
            best = (int(gain[k]), out[mine[at[k]]], back[theirs[k]])
    return best


def pack(lengths: list[int], capacity: int = CAPACITY, rounds: int = 200) -> list[list[int]]:
    """Items of each bin: best fit, longest first, then local search.

    The search takes the emptiest bin and exchanges its items with fuller
    underfull bins, fullest first. Every exchange moves tokens to the fuller
    bin, so the sum of squared fills grows, until the emptiest bin is empty or
    nothing fits any more. ``rounds`` bounds the bins tried in a row without
    one being emptied.
    """
    bins = Bins(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bins.place(item, lengths[item], bins.tightest(lengths[item]))
    least = -(-sum(lengths) // capacity)
    open_bins = sorted((b for b in range(len(bins.fill)) if bins.fill[b] < capacity), key=lambda b: bins.fill[b])
    left, failed = sum(map(bool, bins.items)), 0
    for donor in open_bins:
        if left <= least or failed >= rounds:
            break
        for target in reversed(open_bins):
            if not bins.items[donor]:
                break
            if bins.fill[donor] < bins.fill[target] < capacity:
                gain, out, back = _best_exchange(bins, donor, target, lengths)
                if gain:
                    bins.exchange(donor, out, target, back, lengths)
        emptied = not bins.items[donor]
        left -= emptied
        failed = 0 if emptied else failed + 1
    return [x for x in bins.items if x]


def _place(rows: list[tuple], first: int, capacity: int, last_round: bool) -> pa.RecordBatch:
    """Pack pieces into sequences numbered from ``first``; those of emptier ones get none yet, but in the last round."""
    lengths = [r[3] for r in rows]
    out = []
    for number, items in enumerate(pack(lengths, capacity), first):
        full = last_round or sum(lengths[i] for i in items) >= FULL_SHARE * capacity
        at = 0
        for i in items:
            out.append((*rows[i][:4], packed(np.frombuffer(rows[i][4], "<u4")) if not last_round else rows[i][4],
                        number if full else None, at))
            at += lengths[i]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                      [c.split()[0] for c in PLACED.split(", ")])


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1_000):
            part = batch.slice(at, 1_000)
            ids = pa.array([unpacked(x, "<u4").tobytes() for x in part.column("ids").to_pylist()], pa.binary())
            yield part.set_column(part.schema.get_field_index("ids"), "ids", ids)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The tokens of every document, in pieces with a place in sequences of at most ``capacity`` tokens.

    Every document ends with ``end_id``; only longer ones are cut. Columns:
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``sequence_id`` and ``offset``. Pieces of a sequence follow each other
    without a gap.

    Tasks tokenise and pack the documents that they read, in groups of
    ``group_pieces``. Only what lies in sequences that are not nearly full is
    dealt to new groups and packed again, so few tokens move.

    Null and empty texts hold ``end_id`` alone. Repeated rows and null ids are
    packed like any others; other columns are left out.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenise_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = word_encoder(model.value), []
        first = TaskContext.get().partitionId() << 32
        for part in pieces(batches, max_bytes=BATCH_BYTES):
            held += _cut(part.column("doc_id").to_pylist(), *encoder.encode(part.column("text")), capacity, end_id)
            while len(held) >= group_pieces:
                yield _place(held[:group_pieces], first, capacity, last_round=False)
                held, first = held[group_pieces:], first + group_pieces
        if held:
            yield _place(held, first, capacity, last_round=False)

    def pack_again(table: pa.Table) -> pa.Table:
        rows = [(*r[:4], unpacked(r[4], "<u4").tobytes()) for r in zip(*(c.to_pylist() for c in table.columns[:5]))]
        first = -1 - (table.column("group")[0].as_py() << 32) - len(rows)
        return pa.Table.from_batches([_place(rows, first, capacity, last_round=True)])

    checkpoint_root(docs.sparkSession)
    placed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenise_and_pack, PLACED).checkpoint()
    loose = placed.where("sequence_id IS NULL")
    groups = max(1, -(-loose.count() // group_pieces))
    group = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups))
    again = loose.drop("sequence_id", "offset").withColumn("group", group).groupBy("group").applyInArrow(pack_again, PLACED)
    return placed.where("sequence_id IS NOT NULL").mapInArrow(_restore, PLACED).unionByName(again)


def packing_plan(spark, sf_dir: str) -> DataFrame:
    """The packing of all documents, with a checksum in the place of each piece's tokens."""
    placed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                              "sequence_id", "offset")
