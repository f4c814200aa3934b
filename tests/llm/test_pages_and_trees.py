"""Page extraction, conversation trees and manifests, compared with plain loops over small made-up tables."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import articles, merkle, prefix_tree

# Made-up pages, one per layout.
ARTICLE = "<h1>On rates</h1><p>Rates rose, fell, and rose again &amp; again in <a href='/x'>one</a> year.</p><p>Short.</p>"
WANT = "On rates\nRates rose, fell, and rose again & again in one year.\nShort."
JUNK = "<p>Buy now, save a lot, tell all your friends, and come back soon for more of this.</p>"
LAYOUTS = [
    "<nav><a href=/>Home</a></nav><article>{a}</article><footer>{j}</footer>",
    "<body class='comments-open has-sidebar'><header><h1>The Site</h1>{j}</header><main>{a}</main><aside>{j}</aside>",
    "<div id=top-menu><ul><li><a href=/>Home</a></ul></div><div class=wrap><div class=text>{a}</div>"
    "<div class='comment-list'>{j}{j}</div><div class=adBox>{j}</div></div>",
    "<form id=page action=/><div role=navigation>{j}</div><div>{a}</div></form><form>{j}</form>",
    "<table><tr><td class=sidebar>{j}<td><!-- {j} --><script>var a='</p>{j}';</script>{a}</table>",
    "<article>{a}<section class=comments><article>{j}</article></section><div hidden>{j}</div></article>",
    "<div class=cookieNotice>{j}</div><article>{a}<style>p {{ margin: 0 }}</style><button>Share this, now</button></article>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_found_in_any_layout(layout):
    assert articles.article_text(layout.format(a=ARTICLE, j=JUNK)) == WANT


def test_broken_and_extreme_markup():
    assert articles.article_text("<article><p><b>One<br>two<p>three < four &lt;b&gt;<script>never closed") == (
        "One two\nthree < four <b>")
    assert articles.article_text("no markup, at all") == "no markup, at all"
    assert articles.article_text("<nav><a href=/>Home</a></nav>") == ""
    long = "word, " * 200_000
    assert articles.article_text(f"<article><p>{long}</article>") == long.strip()
    for odd in ("<", "<!--", "<a '", "<div>", "<p><b>", "</p>"):
        articles.article_text(odd * 50_000)


def test_extracted_pages_keep_rows_and_columns(spark):
    page = f"<article>{ARTICLE}</article>"
    rows = [(1, page, "old", "x"), (1, page, "old", "x"), (None, page, None, None), (2, None, "old", "y"), (3, "", "", "")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, _ string")
    got = articles.extract_articles(pages)
    assert got.columns == ["page_id", "_", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(i, x, WANT if h else "", len(WANT) if h else 0) for i, h, _, x in rows], key=str)
    assert articles.extract_articles(pages.limit(0)).collect() == []


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node by plain loops: members of each prefix, then sums from the leaves up."""
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    leaves, saved, children = collections.Counter(), collections.Counter(), collections.Counter()
    out = set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
            children[node[:-1]] += 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("steps, bits", [(200_000, 8), (7, 8), (7, 1)])
def test_prefix_tree(spark, monkeypatch, steps, bits):
    monkeypatch.setattr(prefix_tree, "BLOCK_STEPS", steps)
    monkeypatch.setattr(prefix_tree, "JOINED_BLOCKS_BITS", bits)
    # Made-up chat turns: many copies of one conversation, one common first turn, shared beginnings and a long one.
    rng = random.Random(3)
    talks = {i: [("user", "hello")] + [(rng.choice("ua"), rng.choice(["yes", "nö", ""])) for _ in range(rng.randrange(6))]
             for i in range(0, 600, 3)}
    talks |= {9_000 + i: [("user", "hello"), ("assistant", "good day")] for i in range(150)}
    talks |= {5: [("u", "a")] * 300, 7: [], 10_000: []}
    rows = [(c, t, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert {tuple(r) for r in prefix_tree.prefix_tree(turns, ids).collect()} == _tree(talks)


def test_prefix_tree_of_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_tree.prefix_tree(spark.createDataFrame([], schema)).collect() == []
    # A null turn comes first; repeated rows are turns of their own.
    odd = spark.createDataFrame([(1, 1, "u", "b"), (1, None, "u", "a"), (1, 1, "u", "b"), (2, 0, "u", "a")], schema)
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_tree.prefix_tree(odd).collect()}
    assert got == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [8, 1])
def test_manifest(spark, block_levels):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree string"
    rows = [(i, "ab"[i % 7 == 0] if i % 5 else None, "en", i, f"text {i}\n", "x") for i in range(60)]
    rows += [(None, "c", None, None, None, "x"), (3, "a", "en", 3, "text 3\n", "x"), (2**60 + 1, "é", "", 0, "", "x")]
    docs = spark.createDataFrame(rows, schema).repartition(4)
    lost = F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    got = merkle.merkle_manifest(docs, {"text": lost}, block_levels=block_levels).collect()

    def leaf(row, text):
        return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    trees = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees[row[1]].append(leaf(row, row[4]))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {s: _root(trees[s]) for s in order}
    root = _root([subroots[s] for s in order])
    assert sorted((r["doc_id"] or -1, r["leaf"], r["subroot"]) for r in got) == sorted(
        (r[0] or -1, leaf(r, r[4]), subroots[r[1]]) for r in rows)
    for r in got:
        assert r["root"] == root == merkle.fold(r["leaf"], r["proof"])
        text = f"text {r['doc_id']}\n"
        damaged = r["doc_id"] is not None and r["doc_id"] % 2 == 0
        assert r["verified"] == (not damaged)
        if damaged:
            copy = next(x for x in rows if x[0] == r["doc_id"])
            assert r["folded_root"] == merkle.fold(leaf(copy, text.strip("\n")), r["proof"])


def test_manifest_of_few_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame([(1, "a", "en", 1, "x")], schema)
    only = merkle.merkle_manifest(docs).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == "" and only["verified"]
    assert merkle.merkle_manifest(docs.limit(0)).collect() == []
