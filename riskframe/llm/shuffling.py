"""A uniform random shuffle of documents into shards of exact size."""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpoint_root

SHARDS = 40


def hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items are good, out of ``good`` and ``bad`` ones, without replacement.

    Searches outwards from the most likely count, so it takes any total.
    """
    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    low, high = max(0, drawn - bad), min(drawn, good)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    chance = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left, right, at_left, at_right = mode, mode, chance, chance
    rest = rng.random() - chance
    while rest > 0 and (left > low or right < high):
        if right < high:
            at_right *= (good - right) * (drawn - right) / ((right + 1) * (bad - drawn + right + 1))
            right += 1
            rest -= at_right
            if rest <= 0:
                return right
        if left > low:
            at_left *= left * (bad - drawn + left) / ((good - left + 1) * (drawn - left + 1))
            left -= 1
            rest -= at_left
            if rest <= 0:
                return left
    return mode


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> list[list[int]]:
    """How many items go from each partition to each shard in a uniform shuffle.

    ``rows`` are the partitions' sizes and ``columns`` the shards'; both are met exactly.
    """
    rng, free, out = random.Random(seed), list(columns), []
    for size in rows:
        total, counts = sum(free), []
        for shard, room in enumerate(free):
            total -= room
            count = hypergeometric(rng, room, total, size)
            counts.append(count)
            free[shard] -= count
            size -= count
        out.append(counts)
    return out


def shuffle_rows(rows: DataFrame, key: list[str], shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, in an order that is uniform over all orders.

    Shard sizes differ by at most one, and slots run from 0 without a gap.
    Rows fall into partitions by the hash of ``key``. The matrix of exact
    counts from partition to shard is drawn first; then each partition
    permutes its rows and deals them out by its line of the matrix, and each
    shard permutes what it gets. A repeated run gives the same result. Rows
    that are equal in ``key`` are interchangeable.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(parts)))
    counts = {r["_part"]: r["count"] for r in dealt.groupBy("_part").count().collect()}
    total = sum(counts.values())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    present = sorted(counts)
    matrix = communication_matrix([counts[p] for p in present], sizes, seed)
    lines = json.dumps([{"_part": p, "_counts": line} for p, line in zip(present, matrix)])
    plan = rows.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(lines), "array<struct<_part:bigint,_counts:array<bigint>>>")))

    mine = Window.partitionBy("_part").orderBy(F.xxhash64(F.lit(seed + 1), *key), *key)
    place = F.struct(F.lit(0).alias("shard"), F.col("_rank").alias("left"))
    sent = (dealt.withColumn("_rank", F.row_number().over(mine).cast("long"))
            .join(F.broadcast(plan), "_part")
            .withColumn("shard", F.aggregate("_counts", place, lambda done, n: F.struct(
                F.when(done["left"] > 0, done["shard"] + 1).otherwise(done["shard"]).alias("shard"),
                (done["left"] - n).alias("left")), lambda done: done["shard"] - 1)))

    # Each shard is ordered by a second hash, whose first digits split it into even runs.
    order = F.xxhash64(F.lit(seed + 2), *key)
    sent = sent.withColumn("_run", F.pmod(order, F.lit(parts))).drop("_part", "_rank", "_counts")
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = sent.groupBy("shard", "_run").agg(F.count("*").alias("_n")).select(
        "shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(order, *key))
    return (sent.withColumn("_within", within).join(runs, ["shard", "_run"])
            .withColumn("slot", F.col("_before") + F.col("_within") - 1).drop("_run", "_within", "_before"))


def shard_plan(spark, sf_dir: str) -> DataFrame:
    """A place in one of 40 shards for every document."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")).checkpoint()
    return shuffle_rows(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
