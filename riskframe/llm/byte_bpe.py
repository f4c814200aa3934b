"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import pieces
from riskframe.llm.vocabulary import encode_words

# How the vocabulary's text is split before any merge.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """The token-byte table of a local rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _split(pattern: str):
    # White space as Unicode defines it, as the encoder's own pattern engine has it.
    spaces = pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(
        r"\S", r"\P{White_Space}")

    def run(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        find = regex.compile(spaces).findall
        words = [find(x) for x in texts.to_pylist()]
        return (pa.array([w for x in words for w in x], pa.string()),
                np.fromiter(map(len, words), np.int64, len(words)))

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text by byte-level BPE: ``(doc_id, ids binary)``, one row per row.

    ``ids`` holds little-endian unsigned 32-bit integers. There are no special
    tokens: their strings are ordinary text. Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoder():
        # A word is one piece already, so the encoder must not split it again.
        coder = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=shared.value, special_tokens={})
        return lambda words: [coder.encode_ordinary(w) for w in words]

    return encode_words(docs, _split(pattern), encoder)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes that ``ids`` stand for: ``(doc_id, ids, decoded binary)``.

    The token-byte table, as large as the vocabulary, is joined inside each task.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches):
        token = shared.value.__getitem__
        for part in pieces(batches, "ids"):
            texts = [None if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist()))
                     for x in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def token_report(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
