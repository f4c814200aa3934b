"""The article of a web page: paragraphs score the containers around them, and the best one is kept."""

from __future__ import annotations

import html as references
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.text import pieces

# Elements that start a new block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
summary table tbody td tfoot th thead tr ul""".split())
# Blocks that hold sentences, not other blocks: their points go to the container around them.
PARAGRAPHS = frozenset("p pre h1 h2 h3 h4 h5 h6 li dt dd td th figcaption caption summary blockquote".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't markup, and is never article text.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I)
       for tag in ("script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp", "template")}
# Elements that never hold article text: page furniture and controls.
FURNITURE = frozenset("nav aside footer menu dialog search".split())
CONTROLS = frozenset("button select option datalist svg canvas object audio video map label output progress meter".split())
# A start tag of the key ends open elements of the first set, but not beyond one of the second.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"})}
SCOPES = frozenset("html table td th caption button object".split())

# Words of a class, id or role that mark what is not the article.
COMMENTS = frozenset("comment comments commentlist disqus discussion reply replies respond responses".split())
TOPS = frozenset("header masthead".split())
MARKS = COMMENTS | TOPS | frozenset("""ad ads adbox adslot adsense advert adverts advertisement advertisements
advertising sponsor sponsored sponsors promo promos promotion banner nav navbar navigation menu menus breadcrumb
breadcrumbs pagination pager toolbar sidebar sidebars aside complementary widget widgets related recommended
recommendations footer contentinfo copyright notice notices cookie cookies consent gdpr alert alertdialog dialog popup
modal overlay newsletter subscribe subscription signup login share sharing social search form""".split())
# A mark after one of these says what a layout has, not what the element is.
LAYOUT = frozenset("has with without no non hide show".split())
ARTICLE_PARTS = frozenset("article post entry story content".split())

TAG = re.compile(r"([a-zA-Z][^\s/>]*+)([^>=]*+(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')?+[^>=]*+)*+)>")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
COMMA = re.compile("[,،、，;；]")

HIDDEN, COMMENT, TOP, MARKED = 1, 2, 3, 4
MIN_SENTENCE = 25
MAX_UP = 5


@lru_cache(maxsize=4096)
def _mark(attributes: str) -> int:
    """What the attributes of an element say of it: 0, or one of the marks above."""
    found = {m[1].lower(): references.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
    style = found.get("style", "").replace(" ", "").lower()
    if "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in style:
        return HIDDEN
    words = [w.lower() for key in ("class", "id", "role") for w in [*WORD.findall(found.get(key, "")), ""]]
    marks = {w for before, w in zip(["", *words], words) if w in MARKS and before not in LAYOUT}
    if marks & COMMENTS:
        return COMMENT
    if marks and marks <= TOPS:
        return 0 if ARTICLE_PARTS & set(words) else TOP
    return MARKED if marks else 0


class _Page:
    """The block elements of a page, parents before children, and the texts they hold."""

    def __init__(self, html: str):
        self.tags, self.parents, self.marks = ["#page"], [0], [0]
        # Text blocks in page order: (element, text, characters in links).
        self.texts: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int, bool]] = [("#page", 0, False)]
        self._count: dict[str, int] = {}
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self._read(html)
        self._end_block()

    def _read(self, html: str) -> None:
        at, last_tag = 0, html.rfind(">")
        while at < len(html):
            start = html.find("<", at)
            if start < 0 or start > last_tag:
                self._text(html[at:])
                return
            if start > at:
                self._text(html[at:start])
            follows = html[start + 1:start + 2]
            if html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = len(html) if end < 0 else end + 3
            elif follows == "/" and (m := TAG.match(html, start + 2)):
                self._end_tag(m[1].lower())
                at = m.end()
            elif m := TAG.match(html, start + 1):
                tag, at = m[1].lower(), m.end()
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
                else:
                    self._start_tag(tag, m[2])
            elif follows in ("!", "?", "/"):
                at = html.find(">", start) + 1
            else:
                self._text("<")
                at = start + 1

    def _text(self, text: str) -> None:
        if self._open[-1][2]:
            return
        if "&" in text:
            text = references.unescape(text)
        self._parts.append(text)
        if self._in_link:
            self._linked += len(text)

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.texts.append((self._open[-1][1], text, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def _close(self, tags: set[str] | frozenset[str], barriers: set[str] | frozenset[str]) -> None:
        """End the innermost open element among ``tags`` and all in it, unless a barrier lies between."""
        if not any(self._count.get(t) for t in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in tags:
                if any(x[0] in BLOCKS for x in self._open[i:]):
                    self._end_block()
                    self._in_link = False
                for tag, _, _ in self._open[i:]:
                    self._count[tag] -= 1
                del self._open[i:]
                return
            if self._open[i][0] in barriers:
                return

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
        if tag == "a":
            self._in_link = True
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
            if tag in ENDS:
                self._close(*ENDS[tag])
            self._end_block()
        if tag in VOID:
            return
        _, element, mute = self._open[-1]
        mark = _mark(attributes) if "=" in attributes or "hidden" in attributes else 0
        if tag in BLOCKS:
            self.tags.append(tag)
            self.parents.append(element)
            self.marks.append(mark)
            element = len(self.tags) - 1
        elif mark or tag in CONTROLS:
            mute = True
        self._open.append((tag, element, mute))
        self._count[tag] = self._count.get(tag, 0) + 1

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag == "br":
            self._text(" ")
        elif tag in BLOCKS:
            self._close({tag}, SCOPES - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"html"})
        else:
            self._close({tag}, BLOCKS)

    def removed(self, by_marks: bool) -> list[bool]:
        """Which elements are not part of an article, by their kind and (``by_marks``) their class, id and role."""
        n = len(self.tags)
        holds_main, holds_head, out, inside = [False] * n, [False] * n, [False] * n, [False] * n
        for i in range(n - 1, 0, -1):
            main = self.tags[i] == "main"
            head = main or self.tags[i] == "h1" or (self.tags[i] == "article" and not self.marks[i])
            holds_main[self.parents[i]] |= main or holds_main[i]
            holds_head[self.parents[i]] |= head or holds_head[i]
        for i in range(1, n):
            tag, mark, above = self.tags[i], self.marks[i], self.parents[i]
            inside[i] = inside[above] or tag in ("article", "main")
            drop = out[above] or tag in FURNITURE or mark == HIDDEN or (tag == "form" and not holds_head[i])
            drop |= tag == "header" and not inside[i]
            if by_marks and tag not in ("html", "body", "main") and not holds_main[i]:
                drop |= mark == COMMENT or (tag != "article" and (
                    (mark == TOP and not inside[above]) or (mark == MARKED and not holds_head[i])))
            out[i] = drop
        return out


def _choose(page: _Page, out: list[bool]) -> list[str]:
    """The texts of the best-scored container and of those siblings that belong to it."""
    tags, parents = page.tags, page.parents
    n = len(tags)
    points, chars, linked = [0.0] * n, [0] * n, [0] * n
    texts = [t for t in page.texts if not out[t[0]]]
    for element, text, in_links in texts:
        chars[element] += len(text)
        linked[element] += in_links
        worth = (len(text) >= MIN_SENTENCE) + len(COMMA.findall(text)) + min(len(text) / 100, 3.0)
        at = parents[element] if tags[element] in PARAGRAPHS else element
        for up in range(MAX_UP):
            points[at] += worth if not up else worth / 2 if up == 1 else worth / (3 * up)
            if not at:
                break
            at = parents[at]
    for i in range(n - 1, 0, -1):
        chars[parents[i]] += chars[i]
        linked[parents[i]] += linked[i]
    score = [p * (1 - k / c) if c else 0.0 for p, k, c in zip(points, linked, chars)]
    best = max(range(n), key=lambda i: (score[i], -i))
    if not score[best]:
        return []

    # An article element is an article as a whole; one inside it is a comment on it.
    kept, at = {best}, best
    whole = None
    while at:
        if tags[at] == "article" or (tags[at] == "main" and whole is None):
            whole = at
        if tags[at] == "article":
            break
        at = parents[at]
    if whole is not None:
        kept = {whole}
    elif best:
        for i in range(1, n):
            if parents[i] == parents[best] and i != best and chars[i]:
                density = linked[i] / chars[i]
                title = tags[i] in ("h1", "h2") or (tags[i] in ("header", "hgroup") and density < 0.2)
                if title or score[i] >= 0.2 * score[best] or (
                        tags[i] in PARAGRAPHS and density < 0.25 and chars[i] >= 80):
                    kept.add(i)

    belongs = [False] * n
    for i in range(n):
        if i in kept:
            belongs[i] = True
        elif i and belongs[parents[i]]:
            menu = tags[i] in ("ul", "ol", "dl", "div", "section", "table") and chars[i] and linked[i] >= 0.9 * chars[i]
            nested = tags[i] == "article" and whole is not None and tags[whole] == "article"
            belongs[i] = not menu and not nested
    return [text for element, text, _ in texts if belongs[element]]


def article_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty if there is none."""
    if not html:
        return ""
    page = _Page(html)
    return "\n".join(_choose(page, page.removed(True)) or _choose(page, page.removed(False)))


def extract_articles(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each page and its length ``n_chars``, in place of ``html``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. Each paragraph gives points for
    its length and commas to the containers around it, halved at the second
    and less further up; links lower a container's score. The best container
    is kept whole, with siblings that score at least a fifth of it. Inside a
    block, white space becomes one space; blocks are joined by a line feed.

    Null and empty pages have an empty text. Every row gives one row, repeated
    ones too. Columns that are named ``text`` or ``n_chars`` already are replaced.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    rest = F.struct(*(F.col(f"`{c}`") for c in kept)) if kept else F.lit(0)
    source = pages.select(rest.alias("rest"), F.col(f"`{html}`").alias("html"))

    def run(batches):
        for part in pieces(batches, "html"):
            texts = [article_text(x.as_py()) for x in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("rest"), pa.array(texts, pa.string())], ["rest", "text"])

    found = source.mapInArrow(run, f"rest {source.schema['rest'].dataType.simpleString()}, text string")
    return found.select(*(F.col("rest")[c].alias(c) for c in kept), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The article of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_articles(pages.select("page_id", "url", "html"))
