"""Main text of web pages by tree scoring.

Each paragraph earns points for its length and commas and passes them to the container
around it, which passes half of its own on. A container's points are discounted by the share of its
text that lies in links. The best container, or the article element around it, is the core
of the article. From there the search climbs outwards for as long as it finds more of the same article: headings,
paragraphs and sections beside the core, and containers that score well themselves. Menus, headers of
pages, footers, adverts, forms, notices and reader comments are never counted or kept.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*+>?|<(/?)([a-z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)(>?)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")

BLOCKS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section select summary table tbody
td tfoot th thead tr ul""".split())
NEVER_KEPT = frozenset("aside button dialog fieldset footer form head header menu nav select".split())
# Words of class, id and role that name what isn't part of an article. The whole word must do so, if only with a place,
# a kind of box or a number added (site-footer, comment-list, ad-2): has-sidebar and no-comments describe other content.
_NAMES = """(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|
header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo[a-z]*|related|replies|search|share|
sharing|sidebar|signup|social|sponsor[a-z]*|subscribe|toolbar|widgets?)""".replace("\n", "")
NOISE = re.compile(rf"(?:(?:site|top|bottom|main|primary|secondary)[-_]+)?{_NAMES}(?:[-_]*\d[\dx]*+|[-_]+(?:{_NAMES}|area|bar|block|box|"
                   r"buttons?|container|inner|links|list|posts|section|wrap|wrapper))*")
# a container is no noise for its class alone if it holds the whole page
WHOLE = frozenset(("html", "body", "main", "article"))
SEMANTIC_BONUS = {"article": 25.0, "main": 15.0}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# their points go to the container around them
LEAVES = HEADINGS | {"p", "pre", "blockquote", "td", "li", "dd"}
# what continues an article beside its core, however short; other parts need this share of the core's points
TEXT_PARTS = HEADINGS | {"p", "pre", "blockquote", "section", "figure"}
LEAST_SHARE = 0.2
# parts with a larger share of linked text are lists of links
LINKED_SHARE = 0.5


class Node:
    __slots__ = ("tag", "parent", "kept", "in_article", "score", "chars", "linked", "headed", "depth", "part")

    def __init__(self, tag: str, parent: Node | None, kept: bool):
        self.tag, self.parent, self.kept = tag, parent, kept
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.score, self.chars, self.linked, self.headed = SEMANTIC_BONUS.get(tag, 0.0), 0, 0, 0  # characters in all, in links, in headings
        self.part: Node | None = None  # the largest part beside the core that holds this node; the core itself within it

    def points(self) -> float:
        return self.score * (1 - self.linked / self.chars) if self.chars else 0.0

    def around(self) -> list[Node]:
        """This node and all that hold it, innermost first."""
        nodes: list[Node] = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


def _is_noise(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NEVER_KEPT and not (tag == "header" and in_article):  # an article's own header has its title
        return True
    if not attributes or tag in WHOLE:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value.strip() == "true":
            return True
        if name in ("class", "id", "role") and any(map(NOISE.fullmatch, value.split())):
            return True
    return False


def text_blocks(html: str) -> tuple[list[Node], list[tuple[Node, str, int]]]:
    """All nodes, outer ones first, and each run of text between block tags: its node, the text, its linked characters."""
    node = Node("html", None, True)
    nodes = [node]
    blocks: list[tuple[Node, str, int]] = []
    pieces: list[str] = []
    links, linked, at = 0, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split()) if node.kept else ""
        if text:
            blocks.append((node, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    for m in MARKUP.finditer(html):
        if m.start() > at:
            pieces.append(html[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        if m[3] and not m[5]:  # a tag that never ends is text
            pieces.append(m[0])
            continue
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS or tag in NEVER_KEPT:
            close_block()
            if m[2]:
                up: Node | None = node
                while up.parent and up.tag != tag:
                    up = up.parent
                node = up.parent or node
            elif tag != "hr" and not (tag in ("html", "body") and node.tag == tag):
                if node.tag == "p" or (node.tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th")):
                    node = node.parent
                node = Node(tag, node, node.kept and not _is_noise(tag, m[4], node.in_article))
                nodes.append(node)
    pieces.append(html[at:])
    close_block()
    return nodes, blocks


def find_core(nodes: list[Node], blocks: list[tuple[Node, str, int]]) -> Node:
    """Score all nodes and return the best container, or the outermost article element around it."""
    for node, text, linked in blocks:
        node.chars += len(text)
        node.linked += linked
        node.headed += len(text) * (node.tag in HEADINGS)
        node.score += 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= 25 else 0.0
    for node in reversed(nodes[1:]):
        if node.chars:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.headed += node.headed
            node.parent.score += node.score if node.tag in LEAVES else node.score / 2
    best = max((n for n in nodes if n.chars and (n.tag not in LEAVES or not n.parent)), key=lambda n: (n.points(), n.depth))
    return next((n for n in reversed(best.around()) if n.tag == "article"), best)


def _continues(part: Node, core: Node) -> bool:
    """Whether a part beside the core belongs to the same article."""
    if part.headed == part.chars:
        return True
    if part.linked > LINKED_SHARE * part.chars:
        return False
    # An article element says itself what belongs to it.
    return core.tag != "article" and part.tag in TEXT_PARTS or part.points() >= LEAST_SHARE * core.points() > 0


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there is none."""
    nodes, blocks = text_blocks(html or "")
    if not blocks:
        return ""
    core = find_core(nodes, blocks)
    outer = core.around()[1:]
    held = set(outer)
    beside: dict[Node, list[Node]] = {n: [] for n in outer}
    for node in nodes:
        if node not in held:
            node.part = node if node is core or node.parent in held else node.parent.part
            if node.part is node and node is not core and node.chars:
                beside[node.parent].append(node)
    bare = {node for node, _, _ in blocks if node in held}
    kept = {core}
    for around in outer:
        more = {part for part in beside[around] if _continues(part, core)}
        if around in bare and core.tag != "article":
            more.add(around)  # its own text, beside its parts
        if not more and (beside[around] or around in bare):
            break
        kept |= more
    return " ".join(text for node, text, _ in blocks if (node.part or node) in kept)


def article_text(html: Column) -> Column:
    """Main text of each page; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in pages], dtype=object)

    return extract(html)


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; repeated rows give repeated results."""
    return pages.select("page_id", "url", article_text(F.col("html")).alias("text"))
