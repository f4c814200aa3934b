"""Quality rules on repetition inside a document, from a suffix array over its words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import Words, pieces, split_words

MIN_WORDS = 20
REPEAT_WORDS = 8
MAX_COVERED_PERCENT = 30
MAX_REPEAT_WORDS = 200

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "longest_repeat long")


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def repeat_lengths(words: Words, min_words: int = REPEAT_WORDS) -> np.ndarray:
    """For every word, the length of the longest repeat in its own text that starts there.

    Suffixes are ordered by doubling: ranks over 1, 2, 4, ... words, until no
    two suffixes tie. A repeat ends where a suffix parts from a neighbour in
    that order, so the longer of its two common prefixes (the deepest interval
    that holds it) is the length wanted. Lengths below ``min_words`` become 0.
    """
    n = len(words.codes)
    out = np.zeros(n, np.int64)
    if n == 0:
        return out
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    end = words.starts[1:][text]
    index = np.arange(n)

    def after(ranks: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
        """1 + the rank ``step`` words on, 0 beyond the text."""
        on = at + step
        return np.where(on < end[at], ranks[np.minimum(on, n - 1)] + 1, 0)

    ranks = _dense(text * len(words.vocabulary) + words.codes)
    levels, size = [(1, ranks)], 1
    while 2 * size <= min_words:
        ranks = _dense(ranks * (n + 1) + after(ranks, index, size))
        size *= 2
        levels.append((size, ranks))
    # From here on ranks are places in the suffix array, and only ties are sorted again.
    sizes = np.bincount(ranks)
    tied = index[sizes[ranks] > 1]
    ranks = (np.cumsum(sizes) - sizes)[ranks]
    levels[-1] = (size, ranks)
    repeated = tied
    while len(tied):
        keys = ranks[tied] * (n + 1) + after(ranks, tied, size)
        order = np.argsort(keys, kind="stable")
        tied, keys = tied[order], keys[order]
        place = np.arange(len(tied))
        new_old = np.r_[True, np.diff(ranks[tied]) != 0]
        new = np.r_[True, np.diff(keys) != 0]
        old_start = np.maximum.accumulate(np.where(new_old, place, 0))
        start = np.maximum.accumulate(np.where(new, place, 0))
        ranks = ranks.copy()
        ranks[tied] += start - old_start
        size *= 2
        levels.append((size, ranks))
        alone = new & np.r_[new[1:], True]
        tied = tied[~alone]
    if len(repeated):
        order = repeated[np.argsort(ranks[repeated])]
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        for size, ranks in reversed(levels):
            on_a, on_b = a + common, b + common
            inside = (on_a < end[a]) & (on_b < end[b]) & (text[a] == text[b])
            same = ranks[np.minimum(on_a, n - 1)] == ranks[np.minimum(on_b, n - 1)]
            common += np.where(inside & same, size, 0)
        np.maximum.at(out, a, common)
        np.maximum.at(out, b, common)
        out[out < min_words] = 0
    return out


def _covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in at least one repeat."""
    starts = np.flatnonzero(lengths)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(text: str) -> int:
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    filled = [x for x in lines if x.strip(" \t\n\v\f\r")]
    return len(filled) - len(set(filled))


def _measure(text: pa.Array, repeat_words: int) -> list[pa.Array]:
    words = split_words(text)
    starts = words.starts

    def per_text(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[starts[1:]] - total[starts[:-1]]

    lengths = repeat_lengths(words, repeat_words)
    longest = np.zeros(len(text), np.int64)
    at = np.flatnonzero(lengths)
    np.maximum.at(longest, np.searchsorted(starts, at, side="right") - 1, lengths[at])
    chars = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False)
    lines = [_repeated_lines(x) if x else 0 for x in text.to_pylist()]
    symbols = pc.fill_null(pc.count_substring_regex(text, "[#*$%&|<>]"), 0)
    return [pa.array(words.counts, pa.int64()), pa.array(per_text(chars[words.codes]), pa.int64()),
            symbols.cast(pa.int64()), pa.array(lines, pa.int64()),
            pa.array(per_text(_covered(lengths)), pa.int64()), pa.array(longest)]


def repetition_features(docs: DataFrame, repeat_words: int = REPEAT_WORDS) -> DataFrame:
    """Word, symbol, line and repetition counts of every text: ``(doc_id, ...)``, one row per row.

    ``n_repeat_words`` counts the words inside any run of ``repeat_words`` or
    more words that the text holds twice; ``longest_repeat`` is the longest
    such run. Null and empty texts count 0 throughout.
    """
    def run(batches):
        names = ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]
        for part in pieces(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_measure(part.column("text"), repeat_words)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {SCHEMA}")


def judge_repetition(docs: DataFrame, min_words: int = MIN_WORDS, repeat_words: int = REPEAT_WORDS,
                     max_covered_percent: int = MAX_COVERED_PERCENT,
                     max_repeat_words: int = MAX_REPEAT_WORDS) -> DataFrame:
    """:func:`repetition_features` with ``base_failed`` and ``kept``.

    A text fails if it has under ``min_words`` words or if repeats cover over
    ``max_covered_percent`` of them. It's also dropped if one repeat alone is
    longer than ``max_repeat_words``.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_covered_percent * F.col("n_words"))
    return repetition_features(docs, repeat_words).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= max_repeat_words))


def repetition_report(spark, sf_dir: str) -> DataFrame:
    """The repetition verdict on every document."""
    return judge_repetition(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "longest_repeat")


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass :func:`judge_repetition`; those without an id are dropped."""
    kept = judge_repetition(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
