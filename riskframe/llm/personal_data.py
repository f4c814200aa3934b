"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers wherever they stand. The field adds what they
can't express, such as access keys and numbers written in other ways. It
scores whole candidate segments, and picks boundaries and kinds together.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import pieces, put_back, set_aside

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
# A candidate segment has at most so many atoms.
MAX_ATOMS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_CHUNK = re.compile(r"\S+")
_MARK = re.compile(r"[0-9@]")
_ATOM = re.compile(r"\w(?:[\w@.%-]*\w)?|[^\w\s]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _octets(text: str) -> bool:
    """Whether all parts between points are numbers up to 255."""
    parts = [p.lstrip("0") or "0" if p.isdecimal() else "999" for p in text.split(".")]
    return all(len(p) <= 3 and int(p) <= 255 for p in parts)


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses. Each @ is looked at once, so long runs cost no more than others."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            found.append((start, done))
        at = text.find("@", max(done, at + 1))
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, by kind and then by start."""
    found = [("email", *x) for x in _emails(text)]
    if not _DIGITS.search(text):
        return found
    for m in _IP.finditer(text):
        if _octets(m[0]):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_DIGITS.findall(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def regions(text: str) -> list[list[tuple[int, int]]]:
    """Atoms of the stretches that can hold personal data.

    A stretch is a run of neighbouring words that each hold a digit or an @.
    The field gives words without either no segment, so nothing is lost by
    leaving them out.
    """
    out, last = [], -2
    if not _MARK.search(text):
        return out
    for chunk in _CHUNK.finditer(text):
        if _MARK.search(chunk[0]):
            if chunk.start() != last + 1:
                out.append([])
            out[-1] += [m.span() for m in _ATOM.finditer(text, *chunk.span())]
            last = chunk.end()
    return out


def _shape(segment: str) -> str:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", segment[:80]))
    return shape if len(shape) <= 20 else "long"


def segment_features(text: str, start: int, end: int, atoms: int) -> list[str]:
    """What the field looks at in a whole candidate segment and just around it."""
    segment = text[start:end]
    digits = "".join(_DIGITS.findall(segment))
    letters = sum(c.isalpha() for c in segment)
    before = re.findall(r"[^\W\d_]+|[^\w\s]", text[max(0, start - 24):start].lower())
    plain = segment.isalnum()
    return [
        "shape " + _shape(segment),
        f"digits {min(len(digits), 20)} {letters > 0}",
        f"luhn {len(digits) >= 13 and not letters and _luhn(digits)}",
        f"octets {_octets(segment)}",
        f"mixed {plain and letters >= 4 and len(digits) >= 4} {min(len(segment) // 8, 5)}",
        "word before " + next((w for w in reversed(before) if w.isalpha()), ""),
        "mark before " + (text[start - 1:start] if start and not text[start - 1].isalnum() else "in word"),
        f"open end {text[end:end + 1].isalnum() or text[end:end + 1] in ('-', '@')}",
        f"atoms {atoms}",
    ]


def _candidates(text: str, atoms: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
    return [(i, j, segment_features(text, atoms[i][0], atoms[j - 1][1], j - i))
            for i in range(len(atoms)) for j in range(i + 1, min(i + MAX_ATOMS, len(atoms)) + 1)]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _examples(n: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Made-up lines with marked personal data, and lines with numbers that are none."""
    rng = random.Random(seed)
    digits = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9)))

    def card() -> str:
        start = digits(15)
        return start + next(d for d in "0123456789" if _luhn(start + d))

    def plain_number() -> str:
        start = digits(rng.randint(12, 17))
        return start + next(d for d in "0123456789" if not _luhn(start + d))

    def key() -> str:
        return "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice((24, 32, 40, 64))))

    makers = {
        "email": lambda: f"{word()}.{digits(2)}@{word()}{digits(1)}.{word()}.com",
        "ip": lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice(("({}) {}-{}", "+1 ({}) {}-{}", "{}-{}-{}", "{} {} {}")).format(
            digits(3), digits(3), digits(4)),
        "secret": key,
    }
    cues = {"email": ("mail", ""), "ip": ("host", ""), "card": ("card", ""), "phone": ("phone", "call", "tel:"),
            "secret": ('token = "', 'key = "', 'password: ', 'secret="')}
    others = (lambda: digits(rng.randint(1, 7)), lambda: f"{digits(1)}.{digits(1)}.", lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}",
              lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(1)},{digits(3)}", lambda: f"{word()}{digits(2)}",
              plain_number, plain_number, lambda: ".".join(digits(k) for k in (2, 1, 1)) + f".{rng.randint(256, 999)}", lambda: f"@{word()}", lambda: f"{digits(3)} {digits(2)} {digits(2)}")
    out = []
    for i in range(n):
        text, spans = f"{word()} {word()} ", []
        kind = KINDS[i % len(KINDS)] if i % 2 else None
        if kind:
            cue = rng.choice(cues[kind])
            text += cue + (" " if cue and cue[-1] not in '" ' else "")
            value = makers[kind]()
            spans.append((kind, len(text), len(text) + len(value)))
            text += value + ('"' if cue.endswith('"') else rng.choice(("", ".", ",", "###")))
        else:
            text += rng.choice(others)()
        out.append((f"{text} {word()}", spans))
    return out


@lru_cache(maxsize=1)
def train_field(n: int = 600, epochs: int = 6, rate: float = 0.3, seed: int = 5) -> dict[tuple[str, str], float]:
    """Weights of the field, fitted to made-up lines by stochastic gradient ascent on the likelihood."""
    weights: dict[tuple[str, str], float] = defaultdict(float)
    lines = []
    for text, spans in _examples(n, seed):
        for atoms in regions(text):
            places = {(a, b): kind for kind, a, b in spans}
            lines.append((len(atoms), [(i, j, f, places.get((atoms[i][0], atoms[j - 1][1])))
                                       for i, j, f in _candidates(text, atoms)]))
    rng = random.Random(seed)
    for _ in range(epochs):
        rng.shuffle(lines)
        for size, segments in lines:
            scored = [(i, j, f, gold, kind, sum(weights[kind, x] for x in f))
                      for i, j, f, gold in segments for kind in KINDS]
            ending, starting = defaultdict(list), defaultdict(list)
            for s in scored:
                ending[s[1]].append(s)
                starting[s[0]].append(s)
            ahead, behind = [0.0] * (size + 1), [0.0] * (size + 1)
            for at in range(1, size + 1):
                ahead[at] = _log_sum([ahead[at - 1], *(ahead[s[0]] + s[5] for s in ending[at])])
            for at in range(size - 1, -1, -1):
                behind[at] = _log_sum([behind[at + 1], *(behind[s[1]] + s[5] for s in starting[at])])
            for i, j, features, gold, kind, score in scored:
                step = rate * ((gold == kind) - math.exp(ahead[i] + score + behind[j] - ahead[size]))
                if abs(step) > 1e-4:
                    for x in features:
                        weights[kind, x] += step
    return dict(weights)


def field_spans(text: str, weights: dict[tuple[str, str], float]) -> list[tuple[str, int, int]]:
    """The best segmentation of every region, by dynamic programming over its atoms."""
    found = []
    for atoms in regions(text):
        best: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(atoms) + 1)
        for j in range(1, len(atoms) + 1):
            best[j] = (best[j - 1][0], None)
            for i in range(max(0, j - MAX_ATOMS), j):
                features = segment_features(text, atoms[i][0], atoms[j - 1][1], j - i)
                for kind in KINDS:
                    score = best[i][0] + sum(weights.get((kind, x), 0.0) for x in features)
                    if score > best[j][0]:
                        best[j] = (score, (i, kind))
        j = len(atoms)
        while j:
            if best[j][1]:
                i, kind = best[j][1]
                found.append((kind, atoms[i][0], atoms[j - 1][1]))
                j = i
            else:
                j -= 1
    return found


def all_spans(text: str, weights: dict[tuple[str, str], float]) -> list[tuple[str, int, int, bool]]:
    """Base spans, and those of the field that overlap none of them, by kind and start."""
    base = base_spans(text)
    spans = [(*s, True) for s in base]
    places = sorted((start, end) for _, start, end in base)
    starts, last_ends = [a for a, _ in places], list(accumulate((b for _, b in places), max))
    for kind, start, end in field_spans(text, weights):
        before = bisect_left(starts, end)
        if not before or last_ends[before - 1] <= start:
            spans.append((kind, start, end, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def mask(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in spans):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _with_spans(docs: DataFrame, masked: bool) -> DataFrame:
    """``docs`` with ``spans``, and with ``text`` masked if asked for."""
    docs = docs.drop("spans")
    weights = docs.sparkSession.sparkContext.broadcast(train_field())
    names = [f"_{i}" for i in range(len(docs.columns))]
    own = docs.toDF(*names)
    text = names[docs.columns.index("text")]

    def run(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        keys = ("kind", "start", "end", "base")
        for part in pieces(batches, text):
            texts, columns = part.column(text).to_pylist(), list(part.columns)
            found = [all_spans(x, weights.value) if x else [] for x in texts]
            if masked:
                columns[names.index(text)] = pa.array([mask(x, s) if s else x for x, s in zip(texts, found)], pa.string())
            spans = [[dict(zip(keys, s)) for s in each] for each in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], [*names, "spans"])

    schema = own.withColumn("spans", F.lit(None).cast(SPANS)).schema
    return own.mapInArrow(run, schema).toDF(*docs.columns, "spans")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` added: kind, start, end (exclusive, in code points) and whether a pattern found it.

    Spans come by kind, in the order of ``KINDS``, then by start. Null and
    empty texts hold none. A column that is named ``spans`` already is replaced.
    """
    return _with_spans(docs, masked=False)


def _joined(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark, sf_dir: str) -> DataFrame:
    """Where every document holds personal data, with counts per kind."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span replaced by its kind in brackets; overlapping spans become one.

    Null and empty texts stay as they are, and so do repeated rows.
    """
    return put_back(_with_spans(set_aside(docs), masked=True), docs, F.col("text"))
