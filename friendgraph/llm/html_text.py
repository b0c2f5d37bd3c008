"""Take the main text out of web pages, with the help of the other pages of the site.

A page is read as a tree of containers (``div``, ``section``, ``li``, ...) that
hold blocks of text.  Elements that name themselves as a menu, footer, advert,
form, comment section and so on are cut at once.

The rest is judged by the site's style tree: the trees of all pages of a host
are merged by container path, and each path gets an importance from two
entropies.  Presentation counts by how much its layout varies from page to page,
content by how few pages share its texts.  Branches of little importance, the
same on page after page, are removed.  An ``article`` or ``main`` element speaks
for what it holds: branches inside it need less importance to stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.llm.spread import read_table, settled, written

#: Pages a path needs before it can be judged, and the importance from which it stays.
MIN_PAGES, MIN_IMPORTANCE = 4, 0.3
#: The importance from which a path inside an article or main element stays.
MIN_MAIN_IMPORTANCE = 0.15
#: How much of the importance comes from presentation; the rest comes from content.
PRESENTATION = 0.3

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)(?=[\s/>]|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")

MAIN = {"article", "main"}
NOISE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu", "button", "select", "head"}
CONTAINERS = MAIN | NOISE_TAGS | {"div", "section", "ul", "ol", "dl", "li", "table", "td", "th", "figure", "details",
                                  "blockquote", "center", "fieldset"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "br", "hr", "pre", "tr", "dt", "dd", "address",
                       "body", "html", "figcaption", "summary", "caption", "option", "tbody", "thead", "tfoot"}
#: Containers that are told apart by their number among their like when they have no name.
NUMBERED = CONTAINERS - MAIN - NOISE_TAGS - {"li", "td", "th"}
#: Start of the path of what an article or main element holds.
IN_MAIN = "main:"
#: First words of class, id and role names that mark an element as no part of the main text.
NOISE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|menu"
    r"|modal|nav\w*|newsletter|notices?|popup|promo\w*|respond|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|widgets?)(?:$|[\s_-])|^header$", re.I)

Block = tuple[str, str, str, bool]


def _closed(html: str) -> set[int]:
    """Where the containers start that have an end tag of their own."""
    stack: list[tuple[str, int]] = []
    closed = set()
    for m in _MARKUP.finditer(html):
        name = (m["tag"] or "").lower()
        if name in CONTAINERS and not m["end"]:
            if not (m["rest"] or "").endswith("/"):
                stack.append((name, m.start()))
        elif name in CONTAINERS:
            opened = [i for i, (t, _) in enumerate(stack) if t == name]
            if opened:
                closed.add(stack[opened[-1]][1])
                del stack[opened[-1]:]
    return closed


def page_blocks(html: str) -> Iterator[Block]:
    """The page's blocks in order: container path, tag, text, and whether an article or main element holds it."""
    stack: list[tuple[str, str, bool, int]] = []  # tag, its step of the path, whether it is noise, where it starts
    like: Counter[tuple[int, str]] = Counter()  # unnamed containers by where their parent starts and tag
    parts: list[str] = []
    tag, at = "body", 0

    def block() -> Iterator[Block]:
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text and not any(noise for _, _, noise, _ in stack):
            main = any(t in MAIN for t, _, _, _ in stack)
            yield IN_MAIN * main + "/".join(step for _, step, _, _ in stack), tag, text, main

    for m in _MARKUP.finditer(html):
        parts.append(html[at:m.start()])
        at = m.end()
        name = (m["tag"] or "").lower()
        if name not in BLOCKS:
            continue
        yield from block()
        tag = name
        if name not in CONTAINERS:
            continue
        if m["end"]:
            opened = [i for i, (t, _, _, _) in enumerate(stack) if t == name]
            if opened:
                del stack[opened[-1]:]
            continue
        inside = any(t in MAIN for t, _, _, _ in stack)
        if name in MAIN and not inside and any(noise for _, _, noise, _ in stack):
            # An advert or menu left open before it has ended; one with an end tag holds the element.
            closed = _closed(html)
            stack = [(t, step, noise and start in closed, start) for t, step, noise, start in stack]
        names = " ".join(filter(None, (x for found in _NAMES.findall(m["rest"] or "") for x in found)))
        noise = name not in MAIN and bool((name in NOISE_TAGS and not (name == "header" and inside))
                                          or NOISE_NAMES.search(names))
        if not (m["rest"] or "").endswith("/"):
            step = f"{name}.{names}" if names else name
            if not names and name in NUMBERED:
                parent = stack[-1][3] if stack else -1
                like[parent, name] += 1
                step = f"{name}:{like[parent, name]}"
            stack.append((name, step, noise, m.start()))
    parts.append(html[at:])
    yield from block()


def main_text(html: str, removed: set[str]) -> str:
    """The text of all branches of a page that are not in ``removed``.

    A page whose article is most of its text and repeats across the site is a
    copy of other pages, so the article stays.
    """
    blocks = list(page_blocks(html))
    kept = [text for path, _, text, _ in blocks if path not in removed]
    repeated = sum(len(text) for path, _, text, main in blocks if main and path in removed)
    if repeated > sum(map(len, kept)):
        kept = [text for path, _, text, main in blocks if main or path not in removed]
    return " ".join(kept)


def _branches(pages: DataFrame) -> DataFrame:
    """A row per page and container path: a hash of its layout and the hashes of its texts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(x: str) -> int:
            return int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little", signed=True)

        for batch in batches:
            rows = []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found: dict[str, tuple[list[str], set[int]]] = {}
                for path, tag, text, _ in page_blocks(html.as_py() or ""):
                    tags, texts = found.setdefault(path, ([], set()))
                    tags.append(tag)
                    texts.add(digest(text))
                rows += [(host, path, digest(" ".join(tags)), sorted(texts)) for path, (tags, texts) in found.items()]
            kinds = [pa.string(), pa.string(), pa.int64(), pa.list_(pa.int64())]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["host", "path", "layout", "texts"])

    return pages.select("host", "html").where("host != ''").mapInArrow(
        read, "host string, path string, layout long, texts array<long>")


def path_importance(pages: DataFrame) -> DataFrame:
    """The merged style tree: ``host``, ``path``, ``pages`` and ``importance`` between 0 and 1.

    ``pages`` has ``host`` and ``html``.  Counts are combined before each
    shuffle, so a host with a third of all pages does not meet in one task.
    """
    branches = settled(_branches(pages))
    layouts = branches.groupBy("host", "path", "layout").count()
    texts = (branches.select("host", "path", F.explode("texts").alias("text"))
             .groupBy("host", "path", "text").count())
    n = F.sum("count").alias("pages")
    # With n pages and layouts on c pages each: -sum(c/n * log_n(c/n)) = 1 - sum(c * ln c) / (n * ln n).
    spread = layouts.groupBy("host", "path").agg(n, F.sum(F.col("count") * F.log("count")).alias("same"))
    shared = texts.groupBy("host", "path").agg(
        (F.sum(F.col("count") * F.log("count")) / F.sum("count")).alias("shared"))
    log_n = F.log("pages")
    varied = 1 - F.col("same") / (F.col("pages") * log_n)
    own = 1 - F.col("shared") / log_n
    return (spread.where("pages > 1").join(shared, ["host", "path"])
            .select("host", "path", "pages", (PRESENTATION * varied + (1 - PRESENTATION) * own).alias("importance")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, and ``n_chars``, its length.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space.  A null or empty page, or one
    that is all menus and the like, has an empty text.  A null ``url`` or one
    without a host has no site to learn from, so only named elements are cut.
    Repeated rows count as pages of their own.  Other columns pass through;
    columns named ``text`` or ``n_chars`` are replaced.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))
    pages = pages.drop("text", "n_chars").withColumn("__host", host)
    tree = path_importance(pages.select(F.col("__host").alias("host"), "html"))
    least = F.when(F.col("path").startswith(IN_MAIN), MIN_MAIN_IMPORTANCE).otherwise(MIN_IMPORTANCE)
    removed = written(tree.where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < least))
                      .groupBy(F.col("host").alias("__host")).agg(F.collect_list("path").alias("__removed")))

    @F.arrow_udf("string")
    def text(html: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", set(g.as_py() or ())) for h, g in zip(html, gone, strict=True)],
                        pa.string())

    return (pages.join(removed, "__host", "left").withColumn("text", text("html", "__removed"))
            .withColumn("n_chars", F.length("text").cast("long")).drop("__host", "__removed"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the folder."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
