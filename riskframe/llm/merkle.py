"""A Merkle manifest of a dataset: a digest and a proof for every row, under one root."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.joins import bounded_broadcast
from riskframe.session import checkpoint_root

FAN_OUT = 3
# A superblock holds the nodes below one node this many levels up.
BLOCK_LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 (hex) of a row: each field as its byte count, ``:`` and its text; null as ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str], total: int, fan_out: int, most: int) -> list[list[str]]:
    """The levels of a superblock, lowest first; ``total`` nodes are in its whole tree."""
    levels = [digests]
    while total > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([_sha("".join(below[i:i + fan_out])) for i in range(0, len(below), fan_out)])
        total = -(-total // fan_out)
    return levels


def _proofs(levels: list[list[str]], fan_out: int, outer: str) -> list[str]:
    """The proof of every node in the lowest level: its steps here, then those in ``outer``."""
    proofs = [outer]
    for level in reversed(levels[:-1]):
        proofs = [f"/{''.join(level[i - i % fan_out:i])}*{''.join(level[i + 1:i - i % fan_out + fan_out])}"
                  f"{proofs[i // fan_out]}" for i in range(len(level))]
    return proofs


def fold(digest: str, proof: str) -> str:
    """The root that a digest leads to: in each step it takes the place of ``*`` among its siblings."""
    for step in proof.split("/")[1:]:
        digest = _sha(step.replace("*", digest))
    return digest


def _reduce(nodes: DataFrame, fan_out: int, most: int) -> DataFrame:
    """Each superblock of ``nodes (tree, position, digest, total)`` as one node of the level above."""
    size = fan_out ** most

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        digests, total = group.sort_values("position")["digest"].tolist(), int(group["total"].iloc[0])
        top = _levels(digests, total, fan_out, most)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "digest": [top], "total": [-(-total // size)]})

    return (nodes.select("tree", "position", "digest", "total", F.expr(f"position div {size}").alias("block"))
            .groupBy("tree", "block").applyInPandas(run, "tree long, position long, digest string, total long"))


def _finish(nodes: DataFrame, outer: DataFrame, fan_out: int, most: int) -> DataFrame:
    """Cogroup each superblock with the nodes it needs from outside, and finish its proofs.

    ``outer (tree, position, proof, subroot, root)`` has a row per superblock.
    Returns it per node, with ``id``, and with the root that ``held`` leads to.
    """
    size = fan_out ** most

    def run(group: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        group, above = group.sort_values("position"), above.iloc[0]
        levels = _levels(group["digest"].tolist(), int(group["total"].iloc[0]), fan_out, most)
        proofs = _proofs(levels, fan_out, above["proof"])
        folded = [None if held is None else fold(held, proof) for held, proof in zip(group["held"], proofs)]
        return group[["tree", "position", "digest", "id"]].assign(
            proof=proofs, subroot=above["subroot"], root=above["root"], folded_root=folded)

    blocks = nodes.withColumn("block", F.expr(f"position div {size}")).groupBy("tree", "block")
    return blocks.cogroup(outer.withColumnRenamed("position", "block").groupBy("tree", "block")).applyInPandas(
        run, "tree long, position long, digest string, id string, proof string, subroot string, root string, "
             "folded_root string")


def merkle_manifest(rows: DataFrame, held: Mapping[str, Column] | None = None, fields: Sequence[str] = FIELDS,
                    key: str = "doc_id", tree: str = "source", fan_out: int = FAN_OUT,
                    block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """A leaf digest, a proof and the roots for every row, and a check of a copy against them.

    The rows of each ``tree``, ordered by ``key``, are the leaves of a tree
    whose nodes hash up to ``fan_out`` nodes below; the roots of all trees
    (``subroot``), ordered by ``tree``, are the leaves of the top tree with
    the one ``root``. Columns: ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof`` (a step per level from the leaf up, each ``/`` and the siblings'
    digests with ``*`` in the row's place), ``folded_root`` and ``verified``.

    ``held`` gives the fields of a copy that differ from ``rows``: its leaves
    are folded with the original proofs into ``folded_root``, and ``verified``
    says whether that is ``root``. Without it the rows check themselves.

    Leaves are reduced superblock by superblock, so a large tree is dealt out.
    What a superblock needs from outside is cogrouped with its leaves. Nulls
    sort first in ``key`` and ``tree``, equal keys by digest; repeated rows
    are leaves of their own. Other columns don't matter. The table of trees
    has to be ordered as a whole: a row per tree and partition.
    """
    checkpoint_root(rows.sparkSession)
    size, held = fan_out ** block_levels, held or {}
    names = {c: F.col(f"`{c}`") for c in fields}
    copy = row_digest([held.get(c, names[c]) for c in fields]) if held else F.lit(None).cast("string")
    leaves = rows.select(F.col(f"`{key}`").alias("id"), F.col(f"`{tree}`").alias("name"),
                         row_digest([*names.values()]).alias("digest"), copy.alias("held"))
    # The number of a row in its partition gives its place in its tree, once earlier partitions are counted.
    placed = (leaves.repartitionByRange("name", "id").sortWithinPartitions("name", "id", "digest")
              .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33))).checkpoint()
    runs = placed.groupBy("name", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    one_tree = Window.partitionBy("name")
    earlier = F.coalesce(F.sum("n").over(one_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = bounded_broadcast(runs.select(
        F.col("name").alias("of"), F.col("part").alias("in"), (earlier - F.col("first")).alias("shift"),
        F.sum("n").over(one_tree).alias("total"),
        (F.dense_rank().over(Window.orderBy("name")) - 1).cast("long").alias("tree")))
    nodes = placed.join(runs, F.col("name").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
        "tree", (F.col("row") + F.col("shift")).alias("position"), "digest", "total",
        F.col("id").cast("string").alias("id"), F.coalesce("held", "digest").alias("held"))

    largest, trees = runs.agg(F.max("total"), F.max("tree") + 1).first()
    plain = {"id": F.lit(None).cast("string"), "held": F.lit(None).cast("string")}

    def reduced(level: DataFrame, count: int) -> list[DataFrame]:
        """``level`` and those above it, up to one node per tree."""
        levels = [level]
        for _ in range(max(1, math.ceil(math.log(max(count or 1, 1), size) - 1e-9))):
            levels.append(_reduce(levels[-1], fan_out, block_levels).withColumns(plain).checkpoint())
        return levels

    inner = reduced(nodes, largest)
    subroots = inner[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), "digest",
                                F.lit(trees or 0).cast("long").alias("total"), "id", "held")
    upper = reduced(subroots, trees)
    above = upper[-1].select("tree", "position", F.lit("").alias("proof"), F.lit("").alias("subroot"),
                             F.col("digest").alias("root"))
    for level in reversed(upper[:-1]):
        above = _finish(level, above, fan_out, block_levels)
    above = above.select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "proof",
                         F.col("digest").alias("subroot"), "root")
    for level in reversed(inner[:-1]):
        above = _finish(level, above.select("tree", "position", "proof", "subroot", "root"), fan_out, block_levels)
    return above.select(
        F.col("id").cast(rows.schema[key].dataType).alias(key), F.col("digest").alias("leaf"), "subroot", "root",
        "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 (hex) of the siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.translate(proof, "/*", ""), 256)
