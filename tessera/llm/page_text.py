"""Main text of web pages, by wrappers induced from the pages of each host.

Pages become trees of blocks in which repeated ones, such as paragraphs, are one node.  The trees of a host's pages are aligned by simple tree matching and merged
into one wrapper.  Nodes whose text is the same on all pages are template; the others are
slots that hold content, unless their element or name says that they are a menu, an advert
or the like.  Wrappers merge with each other too, so tasks build them from their own pages.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.llm.url_filter import host_and_path

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|[^<]+|<""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section
    summary table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNREAD = frozenset("script style textarea title noscript template iframe noframes xmp svg math object audio video canvas".split())
# Elements that the start of another closes, and how far up it looks for them.
CLOSED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "option": ("option", "select"),
             "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tbody": ("tbody thead tfoot", "table"), "tfoot": ("tbody thead", "table")}
CLOSED_BY = {tag: (frozenset(closed.split()), frozenset(scope.split())) for tag, (closed, scope) in CLOSED_BY.items()}

NOT_CONTENT = frozenset("head nav footer aside form menu dialog select button fieldset search".split())
# Words in a class, id or role that mark parts of a page beside its text.
BESIDE = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promotion banner popup modal overlay
    cookie cookies consent gdpr notice notices notification alert newsletter subscribe subscription signup paywall
    nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager toolbar sidebar sidebars aside widget widgets
    footer masthead copyright comment comments reply replies respond disqus discussion reactions
    related recommended share sharing social login search skip complementary contentinfo""".split())

# A class such as "has-sidebar" speaks of the page, not of the block.
ABOUT_OTHERS = frozenset("has with without no".split())

DEEPEST = 100
ENOUGH = 5  # different pages that must agree before a text is template


@dataclass
class Node:
    """A block of a page, or of all pages of a host, with the digests of its own texts."""

    tag: str
    names: frozenset[str]
    children: list[Node] = field(default_factory=list)
    texts: set[int] = field(default_factory=set)     # of a page: all; of a host: those on all pages
    pages: int = 1
    different: set[int] = field(default_factory=set)  # up to ENOUGH digests of pages that have this block
    blocks: list[Block] = field(default_factory=list)  # of a single page only

    @property
    def label(self) -> tuple[str, frozenset[str]]:
        return self.tag, self.names


@dataclass
class Block:
    text: str
    order: int


def _names(attributes: str) -> frozenset[str]:
    """Words of class, id and role that mark parts beside the text; others differ from page to page."""
    if "=" not in attributes:
        return frozenset()
    words = (frozenset(map(str.lower, NAME_PARTS.findall(word))) for value in NAMES.findall(attributes) for word in value.split())
    return frozenset().union(*(w & BESIDE for w in words if not w & ABOUT_OTHERS))


def parse(html: str) -> Node:
    """The tree of blocks of a page; text is kept by the innermost block around it.

    Unclosed and misplaced tags are repaired as browsers do, as far as this matters for blocks.
    Blocks nested deeper than ``DEEPEST`` are hung up there.
    """
    root = Node("", frozenset())
    open_nodes, text, order, unread = [root], [], 0, ""

    def flush() -> None:
        nonlocal order
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            open_nodes[-1].blocks.append(Block(joined, order))
            order += 1
        text.clear()

    at, end = 0, len(html)
    while at < end:
        if unread:  # skip to the end tag of an element whose inside is no text
            found = re.compile(rf"</{unread}(?=[\s/>])", re.I).search(html, at)
            at, unread = (found.start() if found else end), ""
            if not found:
                break
        found = MARKUP.match(html, at)
        at = found.end()
        tag = found[2]
        if tag is None:
            if html[found.start()] != "<" or found.end() == found.start() + 1:
                text.append(found[0])
            continue
        tag = tag.lower()
        if tag in UNREAD:
            text.append(" ")
            if not found[1] and not found[3].endswith("/"):
                unread = tag
            continue
        if tag not in BLOCKS:
            if tag in VOID:
                text.append(" ")
            continue
        if found[1]:
            level = next((i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].tag == tag), 0)
            flush()
            if level and not (tag == "p" and any(n.tag != "p" for n in open_nodes[level + 1:])):
                del open_nodes[level:]
            continue
        flush()
        if open_nodes[-1].tag == "p":
            open_nodes.pop()
        closed, scope = CLOSED_BY.get(tag, ((), ()))
        for i in range(len(open_nodes) - 1, 0, -1) if closed else ():
            if open_nodes[i].tag in closed:
                del open_nodes[i:]
                break
            if open_nodes[i].tag in scope:
                break
        if tag not in VOID:
            node = Node(tag, _names(found[3]))
            open_nodes[:DEEPEST][-1].children.append(node)
            open_nodes.append(node)
    flush()
    return root


def matching(a: list[Node], b: list[Node]) -> list[tuple[int, int]]:
    """Simple tree matching of two lists of children: the pairs, in order, of the largest common tree."""
    if [n.label for n in a] == [n.label for n in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    size = {}
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            size[i, j] = matched_size(x, y)
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + size[i, j])
    pairs, i, j = [], len(a), len(b)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def matched_size(a: Node, b: Node) -> int:
    """Number of nodes that the two trees have in common, by simple tree matching."""
    if a.label != b.label:
        return 0
    return 1 + sum(matched_size(a.children[i], b.children[j]) for i, j in matching(a.children, b.children))


def merged(wrapper: Node, other: Node, same_page: bool = False) -> Node:
    """Align ``other`` with the wrapper and add it: in place, nodes without a partner included.

    Parts of one page are repetitions, so their texts add up; of two pages only common texts stay.
    """
    if same_page:
        wrapper.texts |= other.texts
        wrapper.blocks += other.blocks
    else:
        wrapper.texts &= other.texts
        wrapper.pages += other.pages
        wrapper.different = set(sorted(wrapper.different | other.different)[:ENOUGH])
    pairs = dict((j, i) for i, j in matching(wrapper.children, other.children))
    children, taken = [], 0
    for j, child in enumerate(other.children):
        if j in pairs:
            children += wrapper.children[taken:pairs[j]]
            taken = pairs[j] + 1
            children.append(merged(wrapper.children[pairs[j]], child, same_page))
        else:
            children.append(child)
    wrapper.children = children + wrapper.children[taken:]
    return wrapper


def folded(node: Node, page: int) -> Node:
    """The tree with repetitions merged into one node, and texts as digests.

    Repetitions are blocks of the same label without blocks inside, or else next to each other.
    """
    node.texts = {xxhash.xxh64_intdigest(b.text) for b in node.blocks}
    node.different = {page}
    plain: dict[tuple, Node] = {}
    children: list[Node] = []
    last = None
    for child in (folded(c, page) for c in node.children):
        earlier = plain.get(child.label) if not child.children else last if last and last.label == child.label else None
        if earlier:
            merged(earlier, child, same_page=True)
            continue
        children.append(child)
        if child.children:
            last = child
        else:
            plain[child.label] = child
    node.children = children
    return node


def page_tree(html: str | None) -> Node:
    return folded(parse(html or ""), xxhash.xxh64_intdigest(html or "") >> 1)


def without_texts(node: Node) -> Node:
    """The tree as a part of a wrapper: the blocks of the page are dropped."""
    node.blocks = []
    for child in node.children:
        without_texts(child)
    return node


def beside(node: Node, in_text: bool) -> bool:
    """Whether a node's element or name says that it isn't part of the text around it."""
    return node.tag in NOT_CONTENT or (node.tag == "header" and not in_text) or bool(node.names and node.tag not in ("html", "body", "main"))


def main_text(page: Node, wrapper: Node | None) -> str:
    """The blocks of a page that its host's wrapper doesn't know as template, in page order."""
    kept: list[Block] = []
    inside: list[Block] = []

    def walk(node: Node, known: Node | None, in_text: bool) -> None:
        if beside(node, in_text):
            return
        in_text |= node.tag in ("article", "main")
        # A text is template if all pages with this block have it, and most of the host's pages have this block.
        template = known.texts if known and len(known.different) >= ENOUGH and 2 * known.pages > wrapper.pages else ()
        own = [b for b in node.blocks if xxhash.xxh64_intdigest(b.text) not in template] if template else node.blocks
        kept.extend(own)
        if in_text:
            inside.extend(own)
        partner = dict(matching(node.children, known.children)) if known else {}
        for i, child in enumerate(node.children):
            walk(child, known.children[partner[i]] if i in partner else None, in_text)

    walk(page, wrapper, False)
    return "\n".join(b.text for b in sorted(inside or kept, key=lambda b: b.order))


@lru_cache(maxsize=64)
def _loaded(wrapper: bytes) -> Node:
    return pickle.loads(wrapper)


def _merge_all(trees: Iterator[Node]) -> Node:
    first = next(trees)
    for tree in trees:
        merged(first, tree)
    return first


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """host and wrapper (a pickled tree), from all ``html`` of each ``host``.

    A task first merges its own pages, so that only a few small trees per host are shuffled.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, Node] = {}
        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                tree = without_texts(page_tree(html))
                wrappers[host] = merged(wrappers[host], tree) if host in wrappers else tree
            if len(wrappers) > 1000:
                yield packed(wrappers)
                wrappers = {}
        if wrappers:
            yield packed(wrappers)

    def packed(wrappers: dict[str, Node]) -> pd.DataFrame:
        return pd.DataFrame({"host": list(wrappers), "wrapper": [pickle.dumps(w) for w in wrappers.values()]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        return packed({parts["host"].iloc[0]: _merge_all(map(pickle.loads, sorted(parts["wrapper"])))})

    schema = "host string, wrapper binary"
    return pages.select("host", "html").mapInPandas(run, schema).groupBy("host").applyInPandas(merge, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Null and empty pages have an empty text.  Pages without a host share one wrapper.
    Repeated rows are extracted one by one; an empty table gives an empty one.
    """
    rows = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))

    @F.pandas_udf("string")
    def text_of(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        return pd.Series([main_text(page_tree(h), _loaded(w) if w is not None else None) for h, w in zip(html, wrapper, strict=True)], dtype=object)

    # Written first, so that Spark knows how small they are and need not shuffle the pages.
    wrappers = stored(induce_wrappers(rows), "wrappers")
    return (rows.join(wrappers, "host", "left")
            .select("page_id", "url", text_of("html", "wrapper").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
