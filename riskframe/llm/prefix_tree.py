"""The tree of shared beginnings of conversations, built from its deepest level up."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import bounded_broadcast
from riskframe.session import checkpoint_root

# A step of a path: a digest of all turns so far (16 bytes), then the size of the last text (8 bytes).
STEP = 24
ROOT = bytes(STEP)
# Steps that a task peels at once.
BLOCK_STEPS = 200_000
# Neighbouring blocks that are joined at once.
JOINED_BLOCKS_BITS = 8
ID_BLOCK_BITS = 12

NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, on_left boolean, on_right boolean, part long, block long")


class _Node:
    """What is known of a node so far; ``path[:end]`` ends with its step."""

    __slots__ = ("path", "end", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, path: bytes, end: int, conv_id: int, n_convs: int = 0, n_children: int = 0,
                 n_leaves: int = 0, saved: int = 0, ends: str | None = None):
        self.path, self.end, self.conv_id, self.n_convs = path, end, conv_id, n_convs
        self.n_children, self.n_leaves, self.saved, self.ends = n_children, n_leaves, saved, ends

    def merge(self, other: _Node) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends


def _add(levels: dict[int, dict[bytes, _Node]], depth: int, node: _Node) -> None:
    level = levels.setdefault(depth, {})
    step = node.path[node.end - STEP:node.end]
    if step in level:
        level[step].merge(node)
    else:
        level[step] = node


def _peel(levels: dict[int, dict[bytes, _Node]], left: set[bytes], right: set[bytes],
          place: tuple[int, int], name_all: bool = False) -> Iterator[tuple]:
    """Strip the last turn of the deepest nodes, merge what becomes equal, and go on to the root.

    ``levels[d]`` holds what ended at depth ``d``; stripped nodes join it.
    Nodes in ``left`` or ``right`` may go on in the block before or after, so
    they are handed on unfinished, as a row with that flag, and add nothing to
    the node above yet. Only they keep their step as ``node``, unless ``name_all``.
    """
    for depth in range(max(levels, default=-1), -1, -1):
        level = levels.pop(depth, {})
        for step, node in level.items():
            stripped = _Node(node.path, node.end - STEP, node.conv_id)
            if step not in left and step not in right:
                node.saved += (node.n_convs - 1) * int.from_bytes(step[16:], "big")
                node.n_leaves = node.n_leaves or 1
                stripped.n_convs, stripped.n_children = node.n_convs, 1
                stripped.n_leaves, stripped.saved = node.n_leaves, node.saved
            if depth:
                _add(levels, depth - 1, stripped)
        above = levels.get(depth - 1, {})
        for step, node in level.items():
            parent = node.path[node.end - 2 * STEP:node.end - STEP] if depth else None
            known = above.get(parent)
            going_on = step in left, step in right
            ready = known is not None and parent not in left and parent not in right
            yield (step if name_all or any(going_on) else None, None if ready else parent, depth, node.conv_id,
                   known.conv_id if ready else None, node.n_convs, node.n_children, node.n_leaves, node.saved,
                   node.ends, *going_on, *place)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _node_schema() -> pa.Schema:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, NODES.split(", "))])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns, which come in order."""
    def rows():
        current, path, digest = None, [ROOT], b""
        for batch in batches:
            for conv_id, turn, size in zip(*(c.to_pylist() for c in batch.columns[:3])):
                if conv_id != current:
                    if current is not None:
                        yield current, b"".join(path)
                    current, path, digest = conv_id, [ROOT], b""
                if turn is not None:
                    digest = hashlib.blake2b(digest + turn, digest_size=16).digest()
                    path.append(digest + size.to_bytes(8, "big"))
        if current is not None:
            yield current, b"".join(path)

    return _batches(rows(), pa.schema([("conv_id", pa.int64()), ("path", pa.binary())]), 2_000)


def _peel_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of conversations that come sorted by path, in blocks."""
    part = TaskContext.get().partitionId()

    def steps(path: bytes) -> set[bytes]:
        return {path[i:i + STEP] for i in range(0, len(path), STEP)}

    def rows():
        levels, first, last, held, block = {}, b"", None, 0, 0
        ending, ids = None, None

        def end():
            ending.ends = ids.hexdigest()
            _add(levels, len(last) // STEP - 1, ending)

        for batch in batches:
            for path, conv_id, n_convs, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if path == last:
                    ids.update(b"," + text.encode())
                    ending.merge(_Node(path, len(path), conv_id, n_convs))
                    continue
                if last is not None:
                    end()
                    if held >= BLOCK_STEPS:
                        yield from _peel(levels, steps(first), steps(last), (part, block))
                        levels, held, last, block = {}, 0, None, block + 1
                first = path if last is None else first
                last, ending, ids = path, _Node(path, len(path), conv_id, n_convs), hashlib.sha256(text.encode())
                held += len(path) // STEP
        if last is not None:
            end()
            yield from _peel(levels, steps(first), steps(last), (part, block))

    return _batches(rows(), _node_schema())


def _join_blocks(last_round: bool):
    """Merge the unfinished nodes of neighbouring blocks, and peel them."""
    def run(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["part"], r["block"]))
        blocks = [(r["part"], r["block"]) for r in rows]
        left = {r["node"] for r, b in zip(rows, blocks) if r["on_left"] and b == blocks[0]}
        right = {r["node"] for r, b in zip(rows, blocks) if r["on_right"] and b == blocks[-1]}
        levels: dict[int, dict[bytes, _Node]] = {}
        for r in rows:
            path = (r["parent"] or b"") + r["node"]
            _add(levels, r["depth"], _Node(path, len(path), r["conv_id"], r["n_convs"], r["n_children"],
                                           r["n_leaves"], r["saved_tokens"], r["ends_sha256"]))
        edges = (set(), set()) if last_round else (left, right)
        # Finished nodes keep their step, by which their children find them.
        joined = _peel(levels, *edges, (blocks[0][0] >> JOINED_BLOCKS_BITS, 0), name_all=True)
        return pa.Table.from_batches(_batches(joined, _node_schema()), _node_schema())

    return run


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    A node stands for the first ``depth`` turns of the conversations that
    share them; the root, at depth 0, for all. Columns: ``conv_id`` (smallest
    of those conversations), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes below it, or itself),
    ``saved_tokens`` (text bytes that needn't be processed again below it and
    in it, if each shared turn is processed once) and ``ends_sha256`` (SHA-256
    of the ids of the conversations that end here, ascending, with commas).

    Conversations sorted by their turns are peeled from the deepest level up,
    in blocks: those that end at a depth are merged with nodes left from the
    level below, then all lose their last turn. Only nodes on the edge of a
    block can go on in the next; they are merged afterwards. Equal
    conversations are merged first, so many copies of one cost no more.

    Turns are ordered by ``turn``, null first, and by their content where
    ``turn`` is equal. A null role or text counts as empty. ``conversations
    (conv_id)`` may add conversations without turns, which end at the root.
    Rows without ``conv_id`` are left out, other columns ignored. Without
    conversations there is no node.
    """
    checkpoint_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    lines = turns.select("conv_id", F.unhex(F.md5(content)).alias("digest"),
                         F.octet_length(text).cast("long").alias("size"), "turn")
    if conversations is not None:
        lines = lines.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = (lines.where("conv_id IS NOT NULL").repartition("conv_id")
             .sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(_paths, "conv_id long, path binary"))

    # Ids of equal conversations are joined in runs, so that no task gets them one by one.
    run = F.shiftright("conv_id", ID_BLOCK_BITS).alias("run")
    equal = paths.groupBy("path", run).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    peeled = (equal.repartitionByRange("path").sortWithinPartitions("path", "run")
              .select("path", "conv_id", "n_convs", "ids").mapInArrow(_peel_sorted, NODES)).checkpoint()

    unfinished = F.col("on_left") | F.col("on_right")
    tops, edges = None, peeled.where(unfinished)
    parts = edges.agg(F.max("part")).first()[0] or 0
    while True:
        last_round = parts >> JOINED_BLOCKS_BITS == 0
        joined = edges.groupBy(F.shiftright("part", JOINED_BLOCKS_BITS).alias("_joined")).applyInArrow(
            _join_blocks(last_round), NODES).checkpoint()
        done = joined.where(~unfinished)
        tops = done if tops is None else tops.unionByName(done)
        if last_round:
            break
        edges, parts = joined.where(unfinished), parts >> JOINED_BLOCKS_BITS

    above = bounded_broadcast(tops.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above")))
    nodes = peeled.where(~unfinished).unionByName(tops).join(above, "parent", "left")
    return nodes.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
