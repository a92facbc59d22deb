"""Main text of web pages by wrapper induction: what pages of one host share is template, the rest content.

A page's elements form a tree in which siblings of one kind are a single node.  The trees of all pages of a
host are aligned, and for every node Spark counts on how many pages its texts recur.  Nodes whose text mostly
recurs are the host's template.  Every page is then aligned with that template by simple tree matching and
read without it, and without regions that are no article by their very kind, such as menus and forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbook.llm.shared import saved, slices

#: A text is template if it recurs on this share of the pages that have its node, and on two at least.
RECURS = 0.05
#: Inside a main element without an article, only text that nearly every page has is template.
ALWAYS = 0.9
#: Fewer different pages of a host say nothing about its template.
FEWEST_PAGES = 3
#: Nodes below this depth are always content.
DEEPEST = 200

#: Comments, tags with quoted attributes, and declarations.  No part gives back what it took, so a match is linear.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>", re.S)
#: The same for pages with an unpaired quote, after which quotes mean nothing.
UNPAIRED = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>", re.S)
NAMES = re.compile(r"""(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article, and names that say so.
ASIDE = frozenset("nav footer aside form button select dialog head menu object".split()) | RAW
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer menu nav navbar navigation"
    " newsletter notice pagination popup promo related reply share sidebar social sponsored subscribe toolbar widget".split()
)
RAW_ENDS = {tag: re.compile(f"</{tag}", re.I | re.A) for tag in RAW}
MAIN = frozenset("article main".split())
#: A form around any of these is the layout of an old page, no form to fill in.
PAGE_PARTS = MAIN | frozenset("h1 nav header footer".split())
#: Elements whose names describe the page or a section's subject, never an aside.
NEVER_NAMED = MAIN | frozenset("html body h1 h2 h3 h4 h5 h6".split())
#: Names of regions that are often made of article elements themselves, one for each comment or teaser.
OWN_ARTICLES = frozenset("comment comments related reply".split())


class Node:
    """Elements of one kind under one parent, with the text blocks that lie directly in them."""

    __slots__ = ("article", "aside", "aside_names", "children", "constant", "depth", "holds_main", "holds_page", "label", "main", "parent")

    def __init__(self, label: str, parent: Node | None = None) -> None:
        self.label, self.parent = label, parent
        self.aside = self.article = self.main = self.holds_main = self.holds_page = False
        self.aside_names: frozenset[str] = frozenset()
        self.constant, self.depth = 0, parent.depth + 1 if parent else 0
        self.children: dict[str, Node] = {}

    def tag(self) -> str:
        return self.label.split(" ", 1)[0]

    def path(self) -> str:
        """The labels from the page down to the node, one a line."""
        labels, node = [], self
        while node.parent:
            labels.append(node.label)
            node = node.parent
        return "\n".join(reversed(labels))


def _child(parent: Node, tag: str, attributes: str) -> Node:
    found = [(m[1].lower(), m[2].strip("\"'").lower().split()) for m in NAMES.finditer(attributes)] if "=" in attributes else []
    names = [w for _, value in found for w in value]
    label = " ".join([tag, *names])
    node = parent.children.get(label)
    if node is None:
        node = parent.children[label] = Node(label, parent)
        node.article = parent.article or tag == "article"
        node.main = parent.main or tag in MAIN or "main" in names
        if found and tag not in NEVER_NAMED:  # an id inside an article is the anchor of a section
            node.aside_names = ASIDE_NAMES.intersection(w for key, value in found if key != "id" or not parent.article for w in value)
    return node


def _mark_holders(node: Node | None, tag: str) -> None:
    """Notes in all regions around an element that they hold an article or a part of the page's layout."""
    main = tag in MAIN
    while node and not (node.holds_page and (node.holds_main or not main)):
        node.holds_page, node.holds_main = True, node.holds_main or main
        node = node.parent


def _mark_asides(root: Node) -> None:
    """Marks regions that are no article by their element or name, with all below them.

    A region that holds an article is layout, whatever it is called.  Only comments, teasers and the like may
    be articles themselves, which shows by another article outside of them.
    """

    def own_articles(node: Node) -> bool:
        tag = node.tag()
        return tag in ASIDE and tag != "form" or not OWN_ARTICLES.isdisjoint(node.aside_names)

    outside, nodes = False, [root]
    while nodes and not outside:
        node = nodes.pop()
        outside = node.tag() == "article"
        nodes += [c for c in node.children.values() if not own_articles(c)]
    nodes = [root]
    while nodes:
        node = nodes.pop()
        for child in node.children.values():
            tag = child.tag()
            called = tag in ASIDE or tag == "header" and not node.main or bool(child.aside_names)
            layout = child.holds_main and not (outside and own_articles(child)) or tag == "form" and child.holds_page and not child.aside_names
            child.aside = node.aside or called and not layout
            nodes.append(child)


def parse_page(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """The page's tree and its text blocks in page order, each with its node.  Time grows with the length alone."""
    root, raw = Node("page"), Node("raw")
    raw.aside = True
    stack: list[tuple[str, Node]] = [("", root)]
    opened: Counter[str] = Counter()
    blocks: list[tuple[Node, str]] = []
    held: list[str] = []
    owner = root

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((owner, text))

    def pop(depth: int) -> None:
        opened.subtract(tag for tag, _ in stack[depth:])
        del stack[depth:]

    at = seek = 0
    markup, last = MARKUP, html.rfind(">")
    while (start := html.find("<", seek)) >= 0:
        comment = html.startswith("<!--", start)
        if start > last and not comment:
            break
        m = markup.match(html, start)
        if m is None and markup is MARKUP and html[start + 1 : start + 2] not in ("", " ", "<"):
            m = UNPAIRED.match(html, start)
            markup = UNPAIRED if m else MARKUP
        if m is None:
            seek = start + 1
            continue
        if start > at:
            if not held:
                owner = stack[-1][1]
            held.append(html[at:start])
        at = seek = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in INLINE:
            if tag in ("br", "img"):
                held.append(" ")
            continue
        close_block()
        if m[1]:
            if opened[tag] > 0:
                pop(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in RAW:
            end = RAW_ENDS[tag].search(html, at)
            at = seek = end.start() if end else len(html)
            if end:
                stack.append((tag, raw))
                opened[tag] += 1
            continue
        if tag in VOID:
            continue
        if stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
            pop(len(stack) - 1)
        parent = stack[-1][1]
        if tag in PAGE_PARTS:
            _mark_holders(parent, tag)
        stack.append((tag, _child(parent, tag, m[3])))
        opened[tag] += 1
    if not held:
        owner = stack[-1][1]
    held.append(html[at:])
    close_block()
    _mark_asides(root)
    return root, blocks


def tree_matching(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the most nodes of two trees that can be paired, level by level.

    Siblings all have different labels, so the best pairing of two nodes' children is by label.
    """
    pairs = [(a, b)] if a.label == b.label else []
    for x, y in pairs:  # grows as it goes
        pairs += [(child, y.children[label]) for label, child in x.children.items() if label in y.children]
    return pairs


def read_blocks(html: str) -> list[tuple[Node, str]]:
    """The blocks that may be content: those of articles and main elements if there are any, else all but asides."""
    own = [(n, t) for n, t in parse_page(html)[1] if not n.aside]
    return [(n, t) for n, t in own if n.main] or own


def template_texts(html: str) -> tuple[int, list[tuple[str, int]]]:
    """What a page says about its host's template: a hash that tells it from other pages, and node and text hash of each block.

    Copies that differ here and there mostly agree in their longest block, so they count as one page.
    Articles are read whole, so their blocks are left out.
    """
    blocks = [(n, t) for n, t in read_blocks(html) if not n.article and n.depth <= DEEPEST]
    if not blocks:
        return 0, []
    longest = max((t for _, t in blocks), key=lambda t: (len(t), t))
    return xxhash.xxh64_intdigest(longest) - (1 << 63), list({(n.path(), xxhash.xxh64_intdigest(t) - (1 << 63)) for n, t in blocks})


def host_templates(rows: DataFrame) -> DataFrame:
    """The template of each host, from all of its pages: host and an array of nodes (path, always).

    A node is template if most of its texts recur on other pages of the host.  Texts are counted before they
    are brought together, so a host may have any number of pages.
    """
    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("text", pa.int64()), ("page", pa.int64())])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page, nodes = template_texts(html)
                found += [(host, path, text, page) for path, text in nodes]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), schema.types, strict=True)], schema=schema)

    seen = saved(rows.select("host", "html").mapInArrow(texts, "host string, path string, text long, page long").distinct(), "page-nodes")
    on_pages = seen.groupBy("host", "path", "text").agg(F.count("*").alias("n"))
    having = seen.select("host", "path", "page").distinct().groupBy("host", "path").agg(F.count("*").alias("pages"))
    nodes = on_pages.join(having, ["host", "path"]).groupBy("host", "path").agg(
        F.first("pages").alias("pages"),
        (F.sum(F.when(F.col("n") >= F.greatest(F.lit(2), F.col("pages") * RECURS), F.col("n")).otherwise(0)) * 2 > F.sum("n")).alias("constant"),
        (F.min("n") >= F.first("pages") * ALWAYS).alias("always"),
    )
    template = nodes.where(F.col("constant") & (F.col("pages") >= FEWEST_PAGES))
    return template.groupBy("host").agg(F.collect_list(F.struct("path", "always")).alias("template"))


def template_tree(nodes: list[dict]) -> Node:
    """The template as a tree of nodes marked 1, or 2 if their text is on nearly every page."""
    root = Node("page")
    for entry in nodes:
        node = root
        for label in entry["path"].split("\n") if entry["path"] else []:
            node = node.children.setdefault(label, Node(label, node))
        node.constant = 1 + entry["always"]
    return root


def extract(html: str, template: Node | None) -> str:
    """The article's blocks, one a line.  Without an article or main element, all that is neither template nor aside."""
    blocks = read_blocks(html)
    if template and any(not n.article for n, _ in blocks):
        root = blocks[0][0]
        while root.parent:
            root = root.parent
        dropped = {id(y) for x, y in tree_matching(template, root) if x.constant > y.main and not y.article}
        blocks = [(n, t) for n, t in blocks if id(n) not in dropped]
    return "\n".join(t for _, t in blocks)


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url and text; empty where a page has none or is null.

    Needs page_id, url and html; other columns are not read.  White space within a block becomes one
    blank, and blocks follow each other in page order with a line feed between.  Each page is read
    whole.  Templates are learnt from all pages of a host; pages without a url share one host without a name.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    # Saved, so that Spark knows their size and need not shuffle the pages to bring both together.
    templates = saved(host_templates(rows), "page-templates")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Node | None] = {}
        for batch in slices(batches, "html"):
            texts, template = [], batch.column("template")
            for i, (html, name) in enumerate(zip(batch.column("html").to_pylist(), batch.column("host").to_pylist(), strict=True)):
                if name not in known:
                    if len(known) > 1000:
                        known = {}
                    known[name] = template_tree(template[i].as_py()) if template[i].is_valid else None
                texts.append(extract(html, known[name]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    schema = pages.select("page_id", "url").withColumn("text", F.lit("")).schema
    return rows.join(templates, "host", "left").select("page_id", "url", "host", "html", "template").mapInArrow(each, schema)
