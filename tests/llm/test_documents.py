"""Operators on documents, compared with plain loops over small tables that the tests build."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from riskframe.llm import byte_bpe, packing, personal_data, quality, relative_lz, repetition, shuffling, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, spans string, n_words string, n_chars long"


def _texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared passages, repeats, odd characters, null and empty."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = line(60)
    texts = [line(rng.randint(0, 400)) for _ in range(30)]
    texts += [f"{line(30)}\n{shared}\t{line(25)}" for _ in range(4)] + [shared, shared]
    texts += [texts[5], texts[5] + " end", texts[6].upper()]
    texts += [line(12) * 1 + "\n" + "\n".join([line(9)] * 6), "a " * 3000, None, "", "   \n ", "one", "two words"]
    return texts + ["x\x1cy\x85z　 'S it's  12.5 %\r\n\x00#*$", "<|endoftext|> a\0b \0 \U0001f600́ ﬁ", line(6000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "own", "own", -1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    """Null ids and repeated rows."""
    return spark.createDataFrame([(None, "a b c", "", "", 0), (None, None, "", "", 0), (7, "a b c " * 9, "", "", 0),
                                  (7, "a b c " * 9, "", "", 0)], SCHEMA)


def test_repetition_counts(docs, texts):
    for r in repetition.judge_repetition(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        if len(words) < 500:
            order = sorted(range(len(words)), key=lambda i: words[i:])
            common = [next((k for k, (x, y) in enumerate(zip(words[a:], words[b:])) if x != y), len(words) - max(a, b))
                      for a, b in zip(order, order[1:])]
            assert r["longest_repeat"] == max([k for k in common if k >= 8], default=0)


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    for anchor_rows in (20_000, 3):
        got = simhash.simhash_components(docs, anchor_rows=anchor_rows).collect()
        assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {
            i: (prints[i], group[i]) for i in prints}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in group if group[i] == i}


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = relative_lz.remove_duplicate_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got} == want
    for r in relative_lz.duplicate_factors(docs).collect():
        own, source = WORD.findall(texts[r["doc_id"]]), WORD.findall(texts[r["source_doc"]])
        assert own[r["start"]:r["start"] + r["length"]] == source[r["source_start"]:r["source_start"] + r["length"]]
        assert (r["source_doc"], r["source_start"]) < (r["doc_id"], r["start"])
    left = relative_lz.drop_duplicate_passages(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        i: w[2] if w[1] else texts[i] for i, w in want.items()}


def test_passages_that_differ_in_one_word_stay(spark):
    # Made-up texts of 20 words whose window hashes agree in their upper 32 bits.
    notice = "a copy of this notice must stay with every page that is sent out to one reader under number"
    texts = {1: f"{notice} 9428", 2: f"{notice} 11638", 3: f"{notice} 11638"}
    apart = spark.createDataFrame(spark.sparkContext.parallelize(list(texts.items()), 3), "doc_id long, text string")
    kept = {r["doc_id"]: r["kept_text"] for r in relative_lz.remove_duplicate_passages(apart).collect()}
    assert kept == texts | {3: ""}


def test_byte_bpe_round_trip(docs, texts):
    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    coder = tiktoken.Encoding("all", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == coder.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text


def test_packing(docs, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    coder = Tokenizer.from_file(path)
    coder.encode_special_tokens = True
    want = set()
    for i, text in texts.items():
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want |= {(i, k, at, len(ids[at:at + 4096]), ids[at:at + 4096].tobytes())
                 for k, at in enumerate(range(0, len(ids), 4096))}
    rows = packing.pack_documents(docs).collect()
    assert {(*r[:4], bytes(r["ids"])) for r in rows} == want and len(rows) == len(want)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 4096) + 1


def test_words_share_encoded_parts():
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        model = file.read()
    coder = Tokenizer.from_str(model)
    coder.encode_special_tokens = True
    chars = [chr(c) for c in (*range(0x250), 0x301, 0x3A3, 0x2028, 0x2C65, 0x4E2D, 0xFB01, 0x1F600)]
    texts = [None, "", "It's ''s we'RE </w> a</w>b", *chars, *(f"x{c}Y 1{c}'s e{c}" for c in chars)]
    encoder = packing.WordEncoder(model)
    ids, ends = encoder.encode(pa.array(texts))
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == coder.encode(text or "", add_special_tokens=False).ids
    encoder = packing.WordEncoder(model)
    encoder.encode(pa.array(["Word word, (word) WORD. word's", "'word'"]))
    assert sorted(encoder.known.to_pylist()) == ["'", "'s", "(", ")", ",", ".", "word"]


def test_packing_plan_has_checksums(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = packing.packing_plan(docs.sparkSession, str(tmp_path))
    assert plan.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    want = {(r["doc_id"], r["piece"]): zlib.crc32(r["ids"]) for r in packing.pack_documents(docs).collect()}
    assert {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in plan.collect()} == want


def test_exchanges_empty_bins():
    lengths = [6, 6, 5, 5, 4, 4]  # best fit needs four bins of 10 if it can't exchange
    bins = packing.pack(lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(6))
    assert len(bins) == 3 and all(sum(lengths[i] for i in b) <= 10 for b in bins)
    assert packing.pack([], 10) == []


def test_personal_data_in_extreme_texts():
    # Made-up texts: a number too long to read as one, and a log full of addresses.
    weights = personal_data.train_field()
    zeros = "0" * 5_000
    assert personal_data.base_spans(f"at 1.2.3.{zeros}7 or 1.2.3.{zeros}999") == [("ip", 3, 5_010)]
    personal_data.all_spans(f"{zeros} 1.{zeros}.3.4", weights)
    log = "x@example.com\n" * 10_000
    spans = personal_data.all_spans(log, weights)
    assert [s for s in spans if s[3]] == [("email", 14 * i, 14 * i + 13, True) for i in range(10_000)]
    assert personal_data.mask(log, spans) == "[email]\n" * 10_000
    assert personal_data.mask("abcdefgh", [("ip", 1, 3, True), ("phone", 2, 5, True)]) == "a[ip]fgh"


def test_personal_data(spark):
    # All values are made up.
    texts = {1: "mail a.b@c.example.com, host 10.0.0.300 or 10.0.0.30.", 2: None, 3: "",
             4: "card 4111-1111-1111-1111 and 4111-1111-1111-1112, call +1 (202) 555-0100!",
             5: 'é token = "3f786850e387550fdab836ed7e6dc881de23001b" version 2.0.'}
    docs = spark.createDataFrame([(i, t, "own", "own", 0) for i, t in texts.items()], SCHEMA)
    rows = personal_data.find_personal_data(docs.drop("spans")).collect()
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"]:s["end"]]) for s in r["spans"]] for r in rows}
    assert found == {1: [("email", "a.b@c.example.com"), ("ip", "10.0.0.30")], 2: [], 3: [],
                     4: [("card", "4111-1111-1111-1111"), ("phone", "+1 (202) 555-0100")],
                     5: [("secret", "3f786850e387550fdab836ed7e6dc881de23001b")]}
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    rows = {r["doc_id"]: r for r in masked.collect()}
    assert rows[1]["text"] == "mail [email], host 10.0.0.300 or [ip]." and rows[1]["spans"] == "own"
    assert rows[5]["text"] == 'é token = "[secret]" version 2.0.' and rows[2]["text"] is None


def test_base_patterns_on_random_text():
    rng = random.Random(8)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choice("aB129.@@-+ ()_é") for _ in range(50))
        got = personal_data.base_spans(text)
        assert [s[1:] for s in got if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in got if s[0] == "ip"] == [
            m.span() for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_shuffle_has_exact_sizes(docs):
    rows = docs.select("doc_id", "text").unionByName(docs.limit(5).select("doc_id", "text"))
    got = shuffling.shuffle_rows(rows, ["doc_id"], shards=7).collect()
    assert len(got) == rows.count()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1


def test_hypergeometric_counts():
    rng = random.Random(2)
    draws = np.array([shuffling.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(draws.mean() - 6) < 0.05 and abs(draws.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    matrix = np.array(shuffling.communication_matrix([5, 0, 9], [4, 5, 5], 1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 9] and matrix.sum(axis=0).tolist() == [4, 5, 5]


def test_quality_on_held_out_labels(spark, sf01):
    scored = quality.quality_report(spark, sf01).where("held_out").join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").collect()
    good = np.array([r["score"] for r in scored if r["quality"] == 1])
    bad = np.array([r["score"] for r in scored if r["quality"] == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.95


def test_quality_learns_from_whole_texts(spark):
    # Made up for the test: texts differ only after 60,000 equal characters.
    rng = np.random.default_rng(5)
    def tail(words):
        return " ".join(rng.choice(words, 4000))
    good, bad = ["harvest", "valley", "quiet", "morning", "river"], ["zzkq", "click", "4412", "$$$", "free!!"]
    start = "the same opening words again " * 2000
    rows = [(i, start + tail(good if i % 2 else bad)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(24)] * 2, "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert min(scores[i] for i in range(25, 40, 2)) > 0.5 > max(scores[i] for i in range(24, 40, 2))


def test_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    ranks = byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    for rows, n in ((odd, 4), (odd.limit(0), 0)):
        assert repetition.judge_repetition(rows).count() == n
        assert simhash.simhash_components(rows).count() == n
        assert relative_lz.remove_duplicate_passages(rows).count() == n
        assert personal_data.find_personal_data(rows).count() == n
        assert byte_bpe.encode(rows, ranks).count() == n
        assert packing.pack_documents(rows).count() == n
        assert shuffling.shuffle_rows(rows, ["doc_id", "text"]).count() == n
        scores = quality.score(rows, quality.fit(rows, labels)).collect()
        assert [r["score"] for r in scores] == [0.5] * n
    groups = [tuple(r) for r in simhash.simhash_components(odd).select("doc_id", "component_id").collect()]
    assert sorted(groups, key=str) == [(7, 7), (7, 7), (None, None), (None, None)]
