"""Main text of web pages by wrapper induction over pages of the same host."""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventide.llm.urls import url_parts
from eventide.session import run_folder
from eventide.sources.sinks import write_and_read

#: A comment, a tag, a tag with stray quotes, a tag that never ends, or a declaration. None reads
#: past the next tag outside quotes, so a page is read in one pass however broken it is.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>"""
    r"""|</?[a-zA-Z][^<>]*|<[!?][^<>]*>?""",
    re.S,
)
LABELS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")
SPACES = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg math xmp".split())
#: Elements that begin and end a block of text.
BLOCK = set(
    "html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary fieldset legend hr nav header footer aside form center".split()
)
#: An open element that a new one of the given kinds ends.
ENDED_BY = {
    "p": BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "li", "dt", "dd"} | {"li", "dt", "dd"},
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"},
}
#: Elements, roles and words of class or id names that mark what isn't the article.
ASIDE_TAGS = set("head nav header footer aside form button select dialog menu object canvas input".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments comentarios "
    "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices "
    "popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements whose text is never running text.
QUIET_TAGS = {"a", "head", "nav", "button", "select", "menu", "object", "canvas"}
#: Elements that are set aside for what they are, however much they hold.
SET_ASIDE = QUIET_TAGS | {"header", "footer", "aside", "dialog", "input"}
#: Words that say nothing about an element's purpose: "site-header-2" is a header, "with-sidebar" no sidebar.
NEUTRAL_WORDS = set(
    "area bar block body bottom box button buttons col column container content fixed global inner item items left links list "
    "main outer page panel primary right row secondary section site slot sticky text top unit wrap wrapper zone".split()
)
ARTICLE = {"article", "main"}
#: Comments may be articles of their own.
COMMENT_WORDS = set("comment comments comentarios reply replies respond".split())
#: Articles with a smaller share of the text are teasers beside the story.
ARTICLE_SHARE = 0.25
#: A container with more of the running text than this is no notice, whatever its name.
WHOLE_SHARE = 0.9

#: A host's layout with fewer different pages has no wrapper.
MIN_PAGES = 5
CONSTANT_SHARE = 0.9
#: Levels that are aligned with the best match of all children; deeper ones match in order.
MATCHED_LEVELS = 50
#: Pages that a task keeps at hand to align others with.
REFERENCES = 256


class Node:
    """An element: its label for alignment, whether it is set aside, and text parts and children in order."""

    __slots__ = ("tag", "label", "aside", "parts", "parent")

    def __init__(self, tag: str, label: str = "", aside: bool = False, parent: Node | None = None):
        self.tag, self.label, self.aside, self.parent = tag, label or tag, aside, parent
        self.parts: list[str | Node] = []

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


def names_aside(name: str, marks: set[str] = ASIDE_WORDS) -> bool:
    """Whether a class or id name marks what isn't the article, by all its words together."""
    words = {w.lower() for w in WORD.findall(name) if not w.isdigit()}
    return bool(words & marks) and words <= ASIDE_WORDS | NEUTRAL_WORDS


def keep_main_content(root: Node) -> None:
    """Take back elements set aside around the page's main content, as page-wide forms and wrappers are.

    That content is the largest article element with a fair share of the
    running text (text outside links and menus). On a page without one it is
    any container, menus and the like apart, that holds nearly all of it.
    """
    order, stack = [], [(root, False)]
    while stack:
        node, quiet = stack.pop()
        quiet = quiet or node.tag in QUIET_TAGS
        order.append((node, quiet))
        stack.extend((c, quiet) for c in node.children())
    size: dict[int, int] = {}
    for node, quiet in reversed(order):
        own = 0 if quiet else sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        size[id(node)] = own + sum(size[id(c)] for c in node.children())
    total = size[id(root)]
    articles = [node for node, _ in order if node.tag in ARTICLE and not node.aside]
    if articles:
        node = max(articles, key=lambda a: size[id(a)])
        while node and size[id(node)] >= ARTICLE_SHARE * total:
            node.aside, node = False, node.parent
        return
    for node, _ in order:
        if node.aside and node.tag not in SET_ASIDE and size[id(node)] > WHOLE_SHARE * total:
            node.aside = False


def parse(source: str) -> Node:
    """The DOM of a page, however broken: stray ends are ignored and open elements end with their parent."""

    def leave(node: Node) -> Node:
        opened[node.tag] -= 1
        return node.parent

    root = node = Node("#root")
    opened: dict[str, int] = {}
    at, end = 0, len(source)
    while at < end:
        m = TAG.search(source, at)
        if not m:
            node.parts.append(html.unescape(source[at:]))
            break
        if m.start() > at:
            node.parts.append(html.unescape(source[at : m.start()]))
        at = m.end()
        closing, tag, attributes = m.group(1, 2, 3) if m.group(2) else m.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if opened.get(tag):
                while node.tag != tag:
                    node = leave(node)
                node = leave(node)
            continue
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = stop.end() if stop else end
            continue
        if tag in BLOCK or tag in ENDED_BY:
            up = node
            while up.parent and tag not in ENDED_BY.get(up.tag, ()) and not (up.tag in BLOCK and up.tag not in ENDED_BY):
                up = up.parent
            if tag in ENDED_BY.get(up.tag, ()):
                while node is not up:
                    node = leave(node)
                node = leave(node)
        names = {k.lower(): a or b or c for k, a, b, c in LABELS.findall(attributes)} if attributes else {}
        labels = f"{names.get('class', '')} {names.get('id', '')}".split() if names else []
        if tag in ARTICLE:
            aside = any(names_aside(n, COMMENT_WORDS) for n in labels)
        else:
            marked = names.get("role", "").lower() in ASIDE_ROLES or any(map(names_aside, labels))
            aside = tag in ASIDE_TAGS or (marked and tag not in ("html", "body"))
        new = Node(tag, f"{tag}.{names.get('class', '')}", aside, node)
        node.parts.append(new)
        if tag not in VOID and not attributes.endswith("/"):
            node = new
            opened[tag] = opened.get(tag, 0) + 1
    keep_main_content(root)
    return root


def blocks(root: Node) -> list[tuple[int, bool, str]]:
    """Blocks of text in page order: the element they stand in, whether in an article, and the text."""
    out: list[tuple[int, bool, str]] = []
    text: list[str] = []
    where, inside = 0, False

    def flush() -> None:
        joined = SPACES.sub(" ", "".join(text)).strip()
        if joined:
            out.append((where, inside, joined))
        text.clear()

    stack: list[tuple[Node | str, int, bool, bool]] = [(root, 0, False, False)]
    while stack:
        item, path, in_article, leaving = stack.pop()
        if isinstance(item, str):
            if not text:
                where, inside = path, in_article
            text.append(item)
            continue
        if item.tag == "br":
            text.append(" ")
            continue
        if item.tag in BLOCK:
            flush()
        if leaving or item.aside:
            continue
        here = xxhash.xxh64_intdigest(item.label, path & 0xFFFFFFFFFFFFFFFF) if item.tag in BLOCK else path
        article = in_article or item.tag in ARTICLE
        if item.tag in BLOCK:
            stack.append((item, path, in_article, True))
        stack.extend((p, here, article, False) for p in reversed(item.parts))
    flush()
    return out


def fingerprint(path: int, text: str) -> int:
    """A signed 64-bit hash of a block's place and text."""
    return int(np.uint64(xxhash.xxh64_intdigest(text, path)).astype(np.int64))


def shape(node: Node, known: dict[int, int]) -> int:
    """A hash of an element's label and those of everything below it."""
    stack = [node]
    while stack:
        top = stack[-1]
        missing = [c for c in top.children() if id(c) not in known]
        if missing:
            stack.extend(missing)
        else:
            known[id(top)] = hash((top.label, *(known[id(c)] for c in top.children())))
            stack.pop()
    return known[id(node)]


def simple_tree_matching(a: Node, b: Node, known: dict[int, int], depth: int = 0) -> tuple[int, list[tuple[Node, Node]]]:
    """The largest order-preserving match of two trees with equal roots: its size, and the matched children.

    Children of equal shape at both ends match one another: no other match
    holds more. The table is for those between. Where it would have over 40,000
    fields, or ``MATCHED_LEVELS`` down, each child takes the next of its label.
    """
    x, y = a.children(), b.children()
    head = next((i for i, (p, q) in enumerate(zip(x, y)) if shape(p, known) != shape(q, known)), min(len(x), len(y)))
    rest = min(len(x), len(y)) - head
    tail = next((i for i, (p, q) in enumerate(zip(x[::-1], y[::-1])) if i >= rest or shape(p, known) != shape(q, known)), rest)
    ends = [*zip(x[:head], y[:head]), *zip(x[len(x) - tail :], y[len(y) - tail :])]
    x, y = x[head : len(x) - tail], y[head : len(y) - tail]
    if depth > MATCHED_LEVELS or len(x) * len(y) > 40_000:
        places: dict[str, list[int]] = {}
        for j, q in enumerate(y):
            places.setdefault(q.label, []).append(j)
        pairs, j = [], 0
        for p in x:
            of_label = places.get(p.label, [])
            k = bisect_left(of_label, j)
            if k < len(of_label):
                pairs.append((p, y[of_label[k]]))
                j = of_label[k] + 1
        return 1 + len(pairs) + len(ends), [*pairs, *ends]
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    gain = [[0] * len(y) for _ in x]
    for i, p in enumerate(x):
        for j, q in enumerate(y):
            if p.label == q.label:
                gain[i][j] = simple_tree_matching(p, q, known, depth + 1)[0] if p.children() and q.children() else 1
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + gain[i][j])
    pairs, i, j = [], len(x), len(y)
    while i and j:
        if gain[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + gain[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((x[i], y[j]))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return 1 + best[-1][-1] + len(ends), [*pairs, *ends]


def layout(root: Node) -> int:
    """A signed 64-bit hash of the kinds of elements in the outer three levels: pages of one layout agree on it."""
    level, kinds = [root], set()
    for _ in range(3):
        level = [c for node in level for c in node.children() if c.tag in BLOCK]
        kinds |= {node.label for node in level}
    return int(np.uint64(xxhash.xxh64_intdigest("\n".join(sorted(kinds)))).astype(np.int64))


def aligned_blocks(reference: Node, page: Node) -> set[int]:
    """Fingerprints of the blocks of ``page`` that stand in elements with a match in ``reference``."""
    known: dict[int, int] = {}
    out, todo = set(), [(reference, page, 0)]
    while todo:
        a, b, path = todo.pop()
        if b.aside:
            continue
        here = xxhash.xxh64_intdigest(b.label, path) if b.tag in BLOCK else path
        if b.tag in BLOCK and not any(c.tag in BLOCK for c in b.children()):
            out.update(fingerprint(here, text) for _, _, text in blocks(b))
        todo.extend((p, q, here) for p, q in simple_tree_matching(a, b, known)[1])
    return out


def main_text(source: str, template: set[int]) -> str:
    """The article of a page: its blocks outside menus, notices and the like, without the host's template.

    If article elements hold a fair share of that text, it is theirs alone;
    otherwise they are teasers beside the story.
    """
    found = blocks(parse(source))
    size = [len(text) for _, _, text in found]
    if sum(n for n, (_, inside, _) in zip(size, found) if inside) >= ARTICLE_SHARE * sum(size):
        found = [b for b in found if b[1]]
    return "\n".join(text for path, _, text in found if not template or fingerprint(path, text) not in template)


def induce_wrappers(pages: DataFrame, folder: str) -> DataFrame:
    """``host`` and ``template``, the constant blocks of each host's pages, from ``host, page`` rows.

    Each task aligns the pages of a host and layout with the first one it
    reads. A block that stands in the same place of at least ``CONSTANT_SHARE``
    of the layout's different pages is template; an element whose text varies
    is a slot for content. Copies of a page count once. If nothing varies, the
    pages differ only in what is set aside, and there is no template.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        references: dict[tuple, Node] = {}
        for batch in batches:
            out = []
            for host, page, print_ in zip(*(batch.column(i) for i in range(3))):
                tree = parse(page.as_py())
                key = (host.as_py(), layout(tree))
                if len(references) >= REFERENCES and key not in references:
                    references.pop(next(iter(references)))
                marks = aligned_blocks(references.setdefault(key, tree), tree)
                out += [(*key, print_.as_py(), mark) for mark in (None, *marks)]
            if out:
                host, kind, print_, mark = zip(*out)
                columns = [pa.array(host, pa.string()), *(pa.array(x, pa.int64()) for x in (kind, print_, mark))]
                yield pa.RecordBatch.from_arrays(columns, names=["host", "layout", "print", "mark"])

    read = pages.where("page is not null and host != ''").select("host", "page", F.xxhash64("page").alias("print"))
    seen = read.mapInArrow(align, "host string, layout long, print long, mark long")
    counts = seen.distinct().groupBy("host", "layout", "mark").agg(F.count("*").alias("n"))
    counts = write_and_read(pages.sparkSession, counts, f"{folder}/counts")
    # The row without a mark counts the layout's pages.
    pages_of = F.max(F.when(F.col("mark").isNull(), F.col("n")))
    by_layout = counts.groupBy("host", "layout").agg(pages_of.alias("pages"), F.count("mark").alias("marks"))
    by_layout = by_layout.where(F.col("pages") >= MIN_PAGES)
    constant = counts.join(by_layout, ["host", "layout"]).where(F.col("mark").isNotNull() & (F.col("n") >= CONSTANT_SHARE * F.col("pages")))
    templates = constant.groupBy("host", "layout", "marks").agg(F.collect_list("mark").alias("template")).where("size(template) < marks")
    return templates.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("template"))).alias("template"))


def extract_text(pages: DataFrame, url: str = "url", source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of every whole page, and ``n_chars``, its length in code points.

    White space within a block becomes one space and blocks are joined by a
    line break. A null or empty page, or one without an article, has an empty
    text. Each host's wrapper is induced from all its pages (see
    ``induce_wrappers``). ``keep`` names the columns to keep, all by default.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c not in ("text", "n_chars")]
    host = url_parts(F.col(url))[0]
    folder = run_folder(pages.sparkSession, "wrappers")
    templates = induce_wrappers(pages.select(host.alias("host"), F.col(source).alias("page")), folder)
    # Once written, its size is known: Spark broadcasts a small table, and pages stay where they are.
    templates = write_and_read(pages.sparkSession, templates, f"{folder}/templates")
    joined = pages.withColumn("_host", host).join(templates.toDF("_host", "_template"), "_host", "left")
    schema = StructType([*(pages.schema[c] for c in keep), StructField("text", StringType()), StructField("n_chars", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index
            texts = [
                main_text(page.as_py() or "", set(template.as_py() or ()))
                for page, template in zip(batch.column(at("_page")), batch.column(at("_template")))
            ]
            kept = [batch.column(at(c)) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=schema.names)

    return joined.select(*keep, F.col(source).alias("_page"), "_template").mapInArrow(run, schema)
