"""Parse HTML into a tree of block elements and text runs, with a markup-based boilerplate label for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import takewhile

# Labels inferred from a block's tag, class, id or role: no signal, possible boilerplate, or definite boilerplate.
PLAIN, SUSPECT, FURNITURE = range(3)

# HTML elements by category. Any other element is treated as inline and is part of the surrounding text run.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements that it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate rather than main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Generic container words, ignored during classification: `ad-slot` is treated as `ad`.
_CONTAINER_WORDS = frozenset(
    "area bar block box buttons container links list section slot unit wrap wrapper".split()
)
# If an element has one of these names, its other names can at most make it SUSPECT, e.g. `layout right-sidebar`.
_CONTENT_NAMES = frozenset("article content entry layout page post story".split())
# Words after a qualifier are ignored because they describe a feature or topic, not the element type: `has-sidebar`.
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass(eq=False, slots=True)
class Node:
    """A block element or, if `tag` is empty, a text run including its inline elements.

    Counts are aggregated over the subtree. The density fields are left for the caller to populate.
    """

    tag: str
    parent: Node | None
    claim: int = PLAIN
    children: list[Node] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse_page(html: str) -> list[Node]:
    """Return the visible nodes in document order, body first. Traversal is iterative, so any nesting depth works."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    nodes, stack = [], [builder.body]
    while stack:
        nodes.append(node := stack.pop())
        stack += reversed(node.children)
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.link_tags += node.link_tags
    return nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.block = self.body = Node("body", None)
        self.open_blocks: Counter[str] = Counter()
        self.run, self.pieces = Node("", None), []
        self.in_link = False
        # The tag whose content is being skipped, and counts of the open tags inside it, including itself.
        self.unread, self.open_unread = "", Counter()

    def close(self) -> None:
        super().close()
        self._end_run()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            self.unread == "svg"
            and tag in _BLOCK_TAGS
            and not self.open_unread["foreignobject"]
        ):
            self.unread = ""
        if self.unread:
            self.open_unread[tag] += 1
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, attrs)
        elif tag in ("br", "hr"):
            self._end_run()
        elif tag in _SKIPPED_TAGS or tag == "span" and _is_hidden(attrs):
            self.unread, self.open_unread = tag, Counter([tag])
        elif tag not in ("html", "head", "body", "meta", "link"):
            self.in_link |= tag == "a"
            self.run.tags += 1
            self.run.link_tags += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.unread and self.open_unread[tag]:
            self.open_unread[tag] -= 1
            self.unread = self.unread if self.open_unread[self.unread] else ""
        elif self.open_blocks[tag]:
            self.unread = ""
            self._end_run()
            while self._close_block() != tag:
                pass
        elif tag == "a":
            self.in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_run()

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.pieces.append(data)
            self.run.link_chars += len(data.strip()) if self.in_link else 0

    def _open_block(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_run()
        while self.block.tag == "p" or self.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close_block()
        is_content_header = tag == "header" and (
            self.open_blocks["article"] or self.open_blocks["main"]
        )
        names = [
            name
            for key, value in attrs
            if value and key in ("class", "id", "role")
            for name in value.split()
        ]
        max_label = (
            PLAIN
            if tag in HEADING_TAGS
            else FURNITURE if _CONTENT_NAMES.isdisjoint(names) else SUSPECT
        )
        label = min(max_label, max(map(_classify_name, names), default=PLAIN))
        self.block = Node(
            tag,
            self.block,
            FURNITURE if tag in BOILERPLATE_TAGS and not is_content_header else label,
        )
        self.open_blocks[tag] += 1
        if not _is_hidden(attrs):
            self.block.parent.children.append(self.block)

    def _close_block(self) -> str:
        closed, self.block = self.block, self.block.parent
        self.open_blocks[closed.tag] -= 1
        self.in_link = False
        return closed.tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            run = self.run
            run.parent, run.text = self.block, text
            run.chars, run.link_chars = len(text), min(run.link_chars, len(text))
            self.block.children.append(run)
        if self.pieces or self.run.tags:
            self.run, self.pieces = Node("", None), []


@lru_cache(maxsize=4096)
def _classify_name(name: str) -> int:
    """Label a class, id or role. The last word decides: `cookieNotice` is boilerplate, `share-price` only suspect."""
    words = takewhile(
        lambda word: word not in _QUALIFIERS,
        map(str.lower, _NAME_WORD_PATTERN.findall(name)),
    )
    is_boilerplate = [
        word in _BOILERPLATE_WORDS for word in words if word not in _CONTAINER_WORDS
    ]
    return (
        PLAIN
        if not any(is_boilerplate)
        else FURNITURE if is_boilerplate[-1] else SUSPECT
    )


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    attr_map = dict(attrs)
    return "hidden" in attr_map or bool(
        re.search(r"display\s*:\s*none", attr_map.get("style") or "")
    )
