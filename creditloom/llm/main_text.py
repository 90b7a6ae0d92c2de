"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. Each node gets a density score and the sum of its children's
densities. The subtree with the largest sum is content. The densities on its path to the body define a threshold,
above which other subtrees with a comparable sum are also content. An isolated advert or copyright line has no
children to sum, so it is excluded without relying on markup hints.

Density cannot distinguish a long comment thread from an article, so markup hints down-weight likely boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import text_or_empty, with_arrow_columns
from creditloom.llm.html_tree import (
    FURNITURE,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PLAIN,
    SUSPECT,
    Node,
    parse_page,
)

# Block weight by markup hint. Boilerplate (FURNITURE) is selected only if the page has almost nothing else.
DENSITY_WEIGHTS = {PLAIN: 1.0, SUSPECT: 0.5, FURNITURE: 1e-4}

# A density sum counts as comparable if it is at least this fraction of the largest.
COMPARABLE_DENSITY_RATIO = 1 / 3

# A text node that is an only child adds to its parent's density sum only at this length (a one-paragraph article).
MIN_ARTICLE_CHARS = 300


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `text`: the page's main content blocks in document order, one per line, with whitespace collapsed.

    Pages of any length or depth are parsed in full, and malformed markup is repaired much as a browser would. Null,
    empty and navigation-only pages give an empty string. If subtrees tie, the longer or earlier one sets the threshold,
    and equal ones are both content. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. An existing `text` column is overwritten, and all others are preserved.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [list(map(main_text, batch.to_pylist()))]

    return with_arrow_columns(pages, text_or_empty(html), "text string", extract_batch)


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    nodes = compute_densities(parse_page(html))
    roots = find_content_roots(nodes)
    content_nodes = set()
    article_nodes = set()
    roots |= _find_short_content_nodes(nodes, roots)
    for node in nodes:
        if node.tag == "article" or node.parent in article_nodes:
            article_nodes.add(node)
        if (
            node in roots
            or node.parent in content_nodes
            and not _is_embedded_boilerplate(node, node in article_nodes)
        ):
            content_nodes.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in content_nodes)


def compute_densities(nodes: list[Node]) -> list[Node]:
    """Set each node's composite `density` and the `density_sum` of its children in place, and return the nodes."""
    page_link_ratio = nodes[0].link_chars / max(1, nodes[0].chars)
    for node in nodes:
        if node.chars:
            tags = max(1, node.tags)
            link_chars = max(1, node.link_chars)
            link_noise = (
                node.chars / max(1, node.chars - node.link_chars) * link_chars
                + page_link_ratio * node.chars
            )
            inverse_link_ratio = node.chars / link_chars * tags / max(1, node.link_tags)
            node.density = (
                node.chars
                / tags
                * math.log(inverse_link_ratio, math.log(link_noise + math.e))
            )
        if node.parent and (
            node.tag or len(node.parent.children) > 1 or node.chars >= MIN_ARTICLE_CHARS
        ):
            node.parent.density_sum += node.density * DENSITY_WEIGHTS[node.claim]
    return nodes


def find_content_roots(nodes: list[Node]) -> set[Node]:
    """Return the roots of the content subtrees. Node densities must already be computed."""
    body, weights = nodes[0], {None: 1.0}
    for node in nodes:
        weights[node] = weights[node.parent] * DENSITY_WEIGHTS[node.claim]
    scores = {
        node: node.density_sum * weights[node]
        for node in nodes
        if node.tag and not _is_link_heavy(node)
    }
    if not scores:
        return set()
    best = max(scores, key=lambda node: (scores[node], node.chars))
    candidates = [
        node
        for node in scores
        if scores[node] >= COMPARABLE_DENSITY_RATIO * scores[best] > 0
    ]
    if _is_layout(best):
        best = max(
            (node for node in candidates if not _is_layout(node)),
            key=scores.get,
            default=best,
        )

    path = list(_iter_self_and_ancestors(best))
    if _is_boilerplate_subtree(path):
        return set()
    threshold = math.sqrt(best.density * min(node.density for node in path))
    roots = {best} | {
        node
        for node in candidates
        if node.density >= threshold and not _is_layout(node)
    }
    headlines = {
        node for node in nodes if node.tag == "h1" and weights[node] >= weights[best]
    }
    return (roots if best is body else roots - {body}) | _find_articles(
        nodes, roots | headlines
    )


def _find_articles(nodes: list[Node], content_nodes: set[Node]) -> set[Node]:
    """Return the `article` elements that contain content or a headline, so that their short blocks are kept too."""
    content_and_ancestors = set(content_nodes)
    for node in reversed(nodes):
        if node in content_and_ancestors:
            content_and_ancestors.add(node.parent)
    return {
        node
        for node in nodes
        if node.tag == "article" and node in content_and_ancestors
    }


def _find_short_content_nodes(nodes: list[Node], roots: set[Node]) -> set[Node]:
    """Return headings, paragraphs and sections next to the content, in wrappers with at least half its density."""
    thresholds = {root: root.density / 2 for root in roots}
    wrappers = set()
    for node in reversed(nodes[1:]):
        if (
            node in thresholds
            and node.tag != "article"
            and node.density >= thresholds[node]
            and not _is_layout(node)
        ):
            wrappers.add(node)
            thresholds.setdefault(node.parent, thresholds[node])
    candidates = (
        child
        for wrapper in wrappers - roots
        for child in wrapper.children
        if child.claim == PLAIN
    )
    return {
        child
        for child in candidates
        if child.tag in ("p", "section", *HEADING_TAGS) and not _is_link_heavy(child)
    }


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _is_link_heavy(node: Node, share: float = 0.8) -> bool:
    return node.link_chars > share * node.chars


def _is_layout(node: Node) -> bool:
    """Return whether a node is a layout container: it has no prose of its own and wraps a menu or an article.

    Trailing links may belong to an article, so for any node other than the body only a leading menu counts.
    """
    child_tags = {child.tag for child in node.children}
    menu_candidates = node.children[:1] if node.parent else node.children
    return child_tags.isdisjoint({"", "p", *HEADING_TAGS}) and (
        bool(child_tags & {"article", "main"})
        or any(map(_is_link_heavy, menu_candidates))
    )


def _is_boilerplate_subtree(path: list[Node]) -> bool:
    """Return whether a subtree, given as its root and ancestors, is in a boilerplate element such as a form.

    Articles and text with a heading are exempt, because some frameworks wrap the whole page in a form, and an
    unclosed header has the same effect.
    """
    is_article = any(
        node.tag in ("article", "main", *HEADING_TAGS)
        for node in (*path, *path[0].children[:-1])
    )
    return not is_article and any(
        node.claim == FURNITURE and node.tag in BOILERPLATE_TAGS for node in path
    )


def _is_embedded_boilerplate(node: Node, in_article: bool) -> bool:
    """Return whether a block inside the content is marked as boilerplate or consists of links unrelated to the text."""
    if node.claim != PLAIN:
        return node.claim == FURNITURE or _is_link_heavy(node, 1 / 3)
    if (
        in_article
        or not _is_link_heavy(node)
        or node.tag in ("", "li")
        or node.tag in HEADING_TAGS
    ):
        return False
    return (
        node.tag == "div"
        or node.parent.parent is None
        or _is_layout(node.parent)
        and not _is_link_heavy(node.parent)
    )
