"""Near-duplicate embeddings, found with hierarchical navigable small-world graphs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components, local_components
from riskframe.session import checkpoint_root

MIN_COSINE = 0.95
# Vectors of one graph at most, and the number of graphs at least.
SHARD_ROWS = 10_000
MIN_SHARDS = 6
NEIGHBOURS = 12
# The beam that audits start from.
BEAM = 8
MIN_RECALL = 0.995
# A layer holds one in so many of the nodes below it.
LAYER_RATIO = 16
_BATCH = 512
# Partitions per graph or pair of graphs, so that few of them meet in one task.
_SPREAD = 4


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one, in double precision and safe from overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _beam_search(nodes: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nearest ``beam`` nodes found, best first, and their cosines.

    All queries move together: each expands its best open nodes, until all in
    its beam are expanded. A missing node is -1, with a cosine of minus infinity.
    """
    q, row = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((q, len(nodes) + 1), np.int16)  # the last column takes missing neighbours
    ids = np.full((q, beam), -1)
    near = np.full((q, beam), -np.inf, np.float32)
    open_ = np.zeros((q, beam), bool)
    new, new_near = entry, np.einsum("qkd,qd->qk", nodes[entry], queries)
    new_near[entry < 0] = -np.inf
    seen[row, entry] = -1
    step = min(4, beam)
    while True:
        ids = np.concatenate([ids, new], axis=1)
        near = np.concatenate([near, new_near], axis=1)
        open_ = np.concatenate([open_, new_near > -np.inf], axis=1)
        order = np.argsort(-near, axis=1)[:, :beam]
        ids, near, open_ = ids[row, order], near[row, order], open_[row, order]
        if not open_.any():
            return ids, near
        first = np.argsort(~open_, axis=1, kind="stable")[:, :step]
        chosen = np.where(open_[row, first], ids[row, first], -1)
        open_[row, first] = False
        new = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(q, -1)
        place = np.arange(1, new.shape[1] + 1, dtype=np.int16)[None, :]
        fresh = (new >= 0) & (seen[row, new] == 0)
        seen[row, np.where(fresh, new, -1)] = np.broadcast_to(place, new.shape)
        fresh &= seen[row, new] == place  # of a node met twice, one stays
        seen[row, np.where(fresh, new, -1)] = -1
        keep = np.argsort(~fresh, axis=1, kind="stable")[:, :max(1, int(fresh.sum(axis=1).max()))]
        new, fresh = np.where(fresh, new, -1)[row, keep], fresh[row, keep]
        new_near = np.einsum("qkd,qd->qk", nodes[new], queries)
        new_near[~fresh] = -np.inf


def _choose(nodes: np.ndarray, base: np.ndarray, options: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` neighbours out of ``options`` for each base node.

    Nearest first, an option is taken if it's nearer to the base than to all
    taken before, so that links lead in different directions; the places left
    go to the nearest of the others.
    """
    if options.shape[1] < count:
        options = np.pad(options, ((0, 0), (0, count - options.shape[1])), constant_values=-1)
    row = np.arange(len(base))[:, None]
    near = np.einsum("bkd,bd->bk", nodes[options], nodes[base])
    near[(options < 0) | (options == base[:, None])] = -np.inf
    order = np.argsort(-near, axis=1)
    options, near = options[row, order], near[row, order]
    near[:, 1:][options[:, 1:] == options[:, :-1]] = -np.inf
    vectors = nodes[options]
    between = vectors @ vectors.transpose(0, 2, 1)
    taken = np.zeros(options.shape, bool)
    for k in range(options.shape[1]):
        closest = np.where(taken, between[:, k], -np.inf).max(axis=1)
        taken[:, k] = (near[:, k] > closest) & (near[:, k] > -np.inf) & (taken.sum(axis=1) < count)
    rank = np.where(taken, 0, np.where(near > -np.inf, 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :count]
    return np.where(rank[row, order] < 2, options[row, order], -1)


@dataclass
class Graph:
    """Layers of a small-world graph; each layer holds the first nodes of the one below."""

    nodes: np.ndarray
    layers: list[np.ndarray]
    beam: int = BEAM

    @staticmethod
    def build(nodes: np.ndarray, seed: int = 1, min_cosine: float = MIN_COSINE) -> Graph:
        """Link the nodes, which must come in random order, and set the beam by :meth:`audit`."""
        sizes = [len(nodes)]
        while sizes[-1] > 2 * LAYER_RATIO:
            sizes.append(sizes[-1] // LAYER_RATIO)
        graph = Graph(nodes, [])
        for level, size in enumerate(reversed(sizes)):
            graph.layers.append(graph._layer(size, NEIGHBOURS * (1 + (level == len(sizes) - 1))))
        while graph.beam < len(nodes) and graph.audit(seed, min_cosine) < MIN_RECALL:
            graph.beam *= 2
        return graph

    def _layer(self, size: int, count: int) -> np.ndarray:
        """Insert nodes in batches: search for neighbours, link them, and link back."""
        links = np.full((size + 1, count), -1)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + max(2 * count, min(done, _BATCH))))
            own = self.nodes[batch] @ self.nodes[batch].T
            options = batch[np.argsort(-own, axis=1)[:, :count + 1]]
            if done:
                found, _ = _beam_search(self.nodes[:size], links, self.nodes[batch], self._enter(self.nodes[batch]), 2 * count)
                options = np.concatenate([options, found], axis=1)
            links[batch] = _choose(self.nodes, batch, options, count)
            source, target = np.repeat(batch, count), links[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            hit, start, n = np.unique(target, return_index=True, return_counts=True)
            for at in range(0, int(n.max()) if len(n) else 0, count):  # many links to one node come in turns
                own = hit[n > at]
                places = start[n > at][:, None] + at + np.arange(count)[None, :]
                within = at + np.arange(count)[None, :] < n[n > at][:, None]
                back = np.where(within, source[np.minimum(places, len(source) - 1)], -1)
                links[own] = _choose(self.nodes, own, np.concatenate([links[own], back], axis=1), count)
            done = batch[-1] + 1
        return links

    def _enter(self, queries: np.ndarray) -> np.ndarray:
        """Where to enter the next layer: the best nodes of the layers above."""
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers:
            entry = _beam_search(self.nodes[:len(links) - 1], links, queries, entry, 8)[0]
        return entry

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        above = Graph(self.nodes, self.layers[:-1])
        return _beam_search(self.nodes, self.layers[-1], queries, above._enter(queries), beam)

    def audit(self, seed: int, min_cosine: float, probes: int = 512) -> float:
        """Share of nodes that are found from a vector at the least cosine that links."""
        rng = np.random.default_rng(seed)
        wanted = rng.integers(0, len(self.nodes), min(probes, 4 * len(self.nodes)))
        base, found = self.nodes[wanted], 0
        aside = rng.standard_normal(base.shape).astype(np.float32)
        aside -= np.einsum("ij,ij->i", aside, base)[:, None] * base
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        queries = np.float32(min_cosine) * base + np.float32((1 - min_cosine**2) ** 0.5) * aside
        for at in range(0, len(wanted), _BATCH):
            ids, near = self.search(queries[at:at + _BATCH], self.beam)
            hit = (ids == wanted[at:at + _BATCH, None]).any(axis=1)
            found += int((hit | (near[:, -1] >= min_cosine)).sum())  # a beam full of links is widened later
        return found / len(wanted)

    def in_range(self, queries: np.ndarray, min_cosine: float):
        """Pairs of query and node at ``min_cosine`` or more; beams full of them are widened."""
        for at in range(0, len(queries), _BATCH):
            left, beam = np.arange(at, min(at + _BATCH, len(queries))), self.beam
            while len(left):
                ids, near = self.search(queries[left], beam)
                full = (near[:, -1] >= min_cosine) & (beam < len(self.nodes))
                i, j = np.nonzero((near >= min_cosine) & ~full[:, None])
                yield left[i], ids[i, j]
                left, beam = left[full], min(2 * beam, len(self.nodes))


SHARD = "shard int, ids binary, copies binary, vectors binary, layers array<binary>, beam int"


def _build_shard(min_cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("order", "ascending"), ("node", "ascending")])
        vectors = np.array(table.column("embedding").to_pylist(), np.float64)
        graph = Graph.build(unit(vectors).astype(np.float32), min_cosine=min_cosine)
        return pa.table({
            "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
            "ids": [table.column("node").to_numpy().tobytes()], "copies": [table.column("copies").to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
            "layers": pa.array([[x.astype(np.int32).tobytes() for x in graph.layers]], pa.list_(pa.binary())),
            "beam": pa.array([graph.beam], pa.int32())})

    return run


def _load(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, Graph]:
    ids = np.frombuffer(row["ids"], np.int64)
    vectors = unit(np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1))
    layers = [np.frombuffer(x, np.int32).reshape(-1, NEIGHBOURS * (1 + (i == len(row["layers"]) - 1)))
              for i, x in enumerate(row["layers"])]
    return ids, np.frombuffer(row["copies"], np.int64), vectors, Graph(vectors.astype(np.float32), layers, row["beam"])


def _link_shards(min_cosine: float):
    """Search each of two shards for the vectors of the other, and verify what is found."""
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["shard"])
        ids, copies, vectors, graph = _load(rows[0])
        same = len(rows) == 1
        ids_b, copies_b, vectors_b, graph_b = (ids, copies, vectors, graph) if same else _load(rows[1])
        found = np.zeros((len(ids), len(ids_b)), bool)
        near = min_cosine - 1e-4  # room for single precision
        for i, j in graph_b.in_range(graph.nodes, near):
            found[i, j] = True
        if same:
            found |= found.T
        else:
            for j, i in graph.in_range(graph_b.nodes, near):
                found[i, j] = True
        links, links_b = np.zeros(len(ids), np.int64), np.zeros(len(ids_b), np.int64)
        n = len(ids) if same else len(ids) + len(ids_b)
        labels = np.arange(n)
        for at in range(0, len(ids), _BATCH):
            i, j = np.nonzero(found[at:at + _BATCH])
            i += at
            for part in range(0, len(i), 1 << 18):
                a, b = i[part:part + (1 << 18)], j[part:part + (1 << 18)]
                sure = (np.einsum("ij,ij->i", vectors[a], vectors_b[b]) >= min_cosine) & ~(same & (a == b))
                a, b = a[sure], b[sure]
                np.add.at(links, a, copies_b[b])
                np.add.at(links_b, b, copies[a])
                labels = local_components(n, a, b if same else len(ids) + b, labels)
        nodes = ids if same else np.concatenate([ids, ids_b])
        links = links if same else np.concatenate([links, links_b])
        linked = np.flatnonzero(links)
        return pa.table({"node": nodes[linked], "links": links[linked], "other": nodes[labels[linked]]})

    return run


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Near-duplicates among embeddings: ``(vec_id, n_links, component_id)``, one row per row.

    Vectors link at a cosine of ``min_cosine`` or more. ``n_links`` counts the
    other vectors linked to one directly, copies included; ``component_id`` is
    the smallest ``vec_id`` reachable. Vectors that are null, empty or zero, or
    hold null, infinite or undefined numbers, link with nothing, nor do those
    of another length or without an id.

    Equal vectors are searched for once. The others are dealt to shards of
    about ``shard_rows``, each with a graph of its own, and every vector is
    looked for in every shard. A graph's beam is widened until an audit finds
    ``MIN_RECALL`` of all probes that lie just at the least cosine; a beam full
    of links is widened further. A link found from either side counts for both.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = rows.where("vec_id is not null and size(embedding) > 0").where(
        ~F.exists("embedding", bad) & F.exists("embedding", lambda x: x != 0))
    keyed = usable.withColumn("key", F.xxhash64("embedding"))
    nodes = keyed.groupBy("key", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn(
        "length", F.size("embedding")).checkpoint()
    lengths = {r["length"]: r["count"] for r in nodes.groupBy("length").count().collect()}
    shards, first, graph_count = F.lit(None), 0, 0
    for length, n in sorted(lengths.items()):  # vectors of different length never meet
        count = max(MIN_SHARDS if n > 100 else 1, -(-n // shard_rows))
        shards = F.when(F.col("length") == length, F.lit(first) + F.pmod(F.xxhash64("node"), F.lit(count))).otherwise(shards)
        first, graph_count = first + (1 << 20), graph_count + count
    graphs = nodes.select(shards.cast("int").alias("shard"), F.xxhash64("node", F.lit(1)).alias("order"), "node",
                          "copies", "embedding").repartition(
        max(1, _SPREAD * graph_count), "shard").groupBy("shard").applyInArrow(_build_shard(min_cosine), SHARD).checkpoint()
    # The table of shard numbers is as long as there are graphs.
    numbers = [r["shard"] for r in graphs.select("shard").collect()]
    family = F.shiftright("shard", 20)
    others = F.filter(F.lit(numbers) if numbers else F.array().cast("array<int>"), lambda s: F.shiftright(s, 20) == family)
    pairs = graphs.withColumn("other", F.explode(others)).withColumns(
        {"a": F.least("shard", "other"), "b": F.greatest("shard", "other")}).drop("other")
    found = pairs.repartition(max(1, _SPREAD * len(numbers) * (len(numbers) + 1) // 2), "a", "b").groupBy("a", "b").applyInArrow(lambda t: _link_shards(min_cosine)(t.drop_columns(["a", "b"])),
                                                 "node long, links long, other long").checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (nodes.select("key", "embedding", "node", "copies").join(counts, "node", "left")
              .join(connected_components(found.select("node", "other")), "node", "left")
              .select("key", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    linked = keyed.join(groups, ["key", "embedding"]).select("vec_id", "n_links", "component_id")
    odd = rows.where("vec_id is null or embedding is null or size(embedding) = 0").union(
        rows.where("vec_id is not null and size(embedding) > 0").where(
            F.exists("embedding", bad) | ~F.exists("embedding", lambda x: F.coalesce(x != 0, F.lit(False)))))
    return linked.union(odd.select("vec_id", F.lit(0).cast("long").alias("n_links"), (F.col("vec_id") + 0).alias("component_id")))


def vector_report(spark, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings, and which one of each component to keep."""
    found = link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
