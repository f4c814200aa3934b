"""Text quality from compression: which labelled texts does a document compress like?"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.text import pieces
from riskframe.session import materialize

# Labelled documents that a model is fitted on, and parts of them that a dictionary is made of, per label.
SAMPLE_DOCS = 4000
DICTIONARY_PARTS = 8000
DICTIONARY_BYTES = 112_640
# Texts are compressed in parts, so that the dictionary matters along the whole text.
PART_BYTES = 512


def _parts(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]


def _dictionary(parts: list[bytes]) -> bytes:
    """A zstandard dictionary of the parts; of few parts, their plain content."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(parts)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)


def difference(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    """By how much better a text compresses with the good texts' dictionary, per byte."""
    parts = _parts(text)
    saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in parts)
    return saved / (sum(map(len, parts)) + 20)


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly damped logistic regression, by Newton's method."""
    if not len(x):
        return 0.0, 0.0
    scale = float(np.std(x)) or 1.0
    inputs = np.stack([x / scale, np.ones(len(x))], axis=1)
    w, damping = np.zeros(2), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - damping @ w
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + damping
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return w[0] / scale, w[1]


def _spread_parts(batches):
    """The parts of whole texts, each with a hash that puts them in random order."""
    for batch in batches:
        for row in pieces([batch], max_bytes=1):
            parts = _parts(row.column("text")[0].as_py() or "")
            order = [xxhash.xxh3_64_intdigest(p) >> 1 for p in parts]
            yield pa.RecordBatch.from_arrays([
                pa.array(row.column("quality").to_pylist() * len(parts), pa.int64()), pa.array(order, pa.int64()),
                pa.array(parts, pa.binary())], ["quality", "spread", "part"])


def _differences(coders):
    """A function for ``mapInArrow`` that compresses whole texts with both dictionaries."""
    def run(batches):
        good, bad = map(_compressor, coders.value)
        for batch in pieces(batches):
            found = [difference(t or "", good, bad) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.float64())], ["doc_id", "quality", "x"])
    return run


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS,
        dictionary_parts: int = DICTIONARY_PARTS) -> dict:
    """Dictionaries of good and bad texts, and the calibration of their difference.

    ``labels(doc_id, quality)`` marks good texts 1 and bad ones 0. At most
    ``sample_docs`` of each are used, chosen by the hash of their id. Half of
    them give the dictionary: ``dictionary_parts`` parts of 512 bytes, drawn
    from all parts of the whole texts. The others are compressed whole for the
    calibration, which weighs them by how often each label occurs.

    Repeated labels count once, and a document with both labels as one of
    each. Of rows that repeat a ``doc_id``, the calibration takes the mean.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").cast("long"), F.col("quality").cast("long")).distinct()
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(*order).limit(sample_docs)
        chosen = part if chosen is None else chosen.union(part)
    turn = F.row_number().over(Window.partitionBy("quality").orderBy(*order))
    chosen = chosen.select("doc_id", "quality", (turn % 2 == 1).alias("in_dictionary"))
    sample = materialize(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id"))

    parts = sample.where("in_dictionary").mapInArrow(_spread_parts, "quality long, spread long, part binary")
    good, bad = (_dictionary([bytes(r["part"]) for r in parts.where(F.col("quality") == label)
                              .orderBy("spread", "part").limit(dictionary_parts).collect()]) for label in (1, 0))
    coders = docs.sparkSession.sparkContext.broadcast((good, bad))
    rest = (sample.where("not in_dictionary").mapInArrow(_differences(coders), "doc_id long, quality long, x double")
            .groupBy("doc_id", "quality").agg(F.avg("x").alias("x")).orderBy("doc_id", "quality").collect())
    x, y = np.array([r["x"] for r in rest]), np.array([float(r["quality"]) for r in rest])
    sizes = {label: max(int((y == label).sum()), 1) for label in (0, 1)}
    weight = np.array([counts.get(r["quality"], 0) / sizes[r["quality"]] for r in rest])
    slope, intercept = _calibrate(x, y, weight / max(weight.mean(), 1e-9) if len(weight) else weight)
    return {"good": good, "bad": bad, "slope": slope, "intercept": intercept}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """The chance that each text is good: ``(doc_id, score)``. Null and empty texts get the same one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        coders = _compressor(m["good"]), _compressor(m["bad"])
        for part in pieces(batches):
            scores = [1 / (1 + math.exp(-max(-30.0, min(30.0, m["slope"] * difference(t or "", *coders) + m["intercept"]))))
                      for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def quality_report(spark, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
