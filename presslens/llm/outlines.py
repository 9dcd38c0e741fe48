"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rt ruby s "
    "samp small span strike strong sub sup time tt u var".split()
)
_PROSE_TAGS = set("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th thead tr".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Boilerplate keywords in a role, class or id, excluding state modifiers such as "has-sidebar".
_BOILERPLATE_NAME = re.compile(
    r"(?<!\S)(?!(?:has|no|with|is|tag|category)[-_])(?:\S*?[-_])?"
    r"(?:ads?|advert\w*?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup"
    r"|promo|related|replies|reply|share|sidebar|social|sponsor(?:ed)?|subscribe)(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z])(?<!has-)(?<!with-)header(?![a-z])")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Outside an article, a block with at least this fraction of link text is treated as a menu.
_MENU_LINK_DENSITY = 0.7


class Subtree(NamedTuple):
    """An element subtree covering the blocks in ``[first, last)``.

    The hash's lowest bit is set for prose: a paragraph, heading or cell with no attributes.
    """

    hash: int
    first: int
    last: int


class Outline(NamedTuple):
    """A page's visible text blocks and subtrees. Blocks marked up as boilerplate are ``None``."""

    blocks: list[str | None]
    subtrees: list[Subtree]


def outline(html: str | None) -> Outline:
    """Parse possibly malformed HTML. Unclosed elements end with their parent or the page."""
    parser = _Parser()
    parser.feed(html or "")
    parser.close()
    return parser.finish()


@dataclass
class _Element:
    tag: str
    kind: str = ""
    is_prose: bool = False
    first: int = 0
    children: list[int] = field(default_factory=list)
    open_inline: list[tuple[str, str]] = field(default_factory=list)
    has_headline: bool = False
    wraps_content: bool = False


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._stack = [_Element("")]
        self._open_tags = Counter()
        self._inside = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._blocks: list[str] = []
        self._subtrees: list[Subtree] = []
        self._ranges = {kind: [] for kind in ("furniture", "article", "main", "links")}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        kind = self._kind(tag, dict(attrs))
        if tag in _INLINE_TAGS:
            kind = (
                "unseen"
                if kind in ("unseen", "furniture")
                else "link" if tag == "a" else ""
            )
            self._stack[-1].open_inline.append((tag, kind))
        else:
            if tag not in _NON_TEXT_TAGS:
                while (open_tag := self._stack[-1].tag) == "p" or tag in _CLOSED_BY.get(
                    open_tag, ()
                ):
                    self._close_element()
                self._end_block()
            self._stack.append(
                _Element(tag, kind, tag in _PROSE_TAGS and not attrs, len(self._blocks))
            )
            self._open_tags[tag] += 1
        self._inside[kind] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            inline_stack = self._stack[-1].open_inline
            if any(name == tag for name, _ in reversed(inline_stack)):
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, kind = inline_stack.pop()
                    self._inside[kind] -= 1
        elif self._open_tags[tag]:
            while self._close_element() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._inside["unseen"]:
            self._pieces.append(data)
            self._n_linked += len(data.strip()) if self._inside["link"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def finish(self) -> Outline:
        """Close any open elements and return the outline with boilerplate removed.

        Content comes from the articles, falling back to the main element, then the whole page.
        """
        while len(self._stack) > 1:
            self._close_element()
        self._inside.clear()
        self._end_block()
        boilerplate, article, main, links = map(
            _get_covered_blocks, self._ranges.values()
        )
        all_blocks = set(range(len(self._blocks)))
        content = (
            article - boilerplate
            or ((main - boilerplate) or (all_blocks - boilerplate)) - links
        )
        blocks = [text if i in content else None for i, text in enumerate(self._blocks)]
        return Outline(blocks, self._subtrees)

    def _kind(self, tag: str, attrs: dict[str, str | None]) -> str:
        if (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style") or "")
        ):
            return "" if tag in ("html", "body") else "unseen"
        if tag == "main" or attrs.get("role") == "main":
            return "main"
        names = (
            " ".join(attrs.get(name) or "" for name in ("role", "class", "id"))
            if attrs
            else ""
        )
        names = (
            ""
            if tag in ("html", "body")
            else _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
        )
        if tag == "header" or _HEADER_NAME.search(names):
            return "" if self._inside["article"] else "furniture"
        if tag in _BOILERPLATE_TAGS or _BOILERPLATE_NAME.search(names):
            return "furniture"
        is_article = (
            "article" in (tag, attrs.get("role"))
            or attrs.get("itemprop") == "articleBody"
        )
        return "article" if is_article else ""

    def _end_block(self) -> None:
        if not self._pieces or self._inside["unseen"]:
            return
        if text := " ".join("".join(self._pieces).split()):
            if self._n_linked >= _MENU_LINK_DENSITY * len(text):
                self._ranges["links"].append(
                    range(len(self._blocks), len(self._blocks) + 1)
                )
            self._blocks.append(text)
            self._stack[-1].children.append(xxh3_64_intdigest(text.encode()))
        self._pieces, self._n_linked = [], 0

    def _close_element(self) -> str:
        element, parent = self._stack[-1], self._stack[-2]
        for _, kind in element.open_inline:
            self._inside[kind] -= 1
        self._end_block()
        self._stack.pop()
        self._open_tags[element.tag] -= 1
        self._inside[element.kind] -= 1

        parent.has_headline |= element.has_headline or element.tag == "h1"
        # An <h1> indicates that an <article> is not a comment, or that a <form> wraps the page.
        if element.has_headline and element.kind == "furniture":
            element.kind = {"article": "article", "form": ""}.get(
                element.tag, "furniture"
            )
        is_content = (
            element.kind == "main" or element.kind == "article" and element.has_headline
        )
        parent.wraps_content |= element.wraps_content or is_content
        if element.children:
            digest = xxh3_64_intdigest(f"{element.tag}{element.children}".encode())
            parent.children.append(digest)
            subtree_hash = digest >> 2 << 1 | element.is_prose
            self._subtrees.append(
                Subtree(subtree_hash, element.first, len(self._blocks))
            )
            # A wrapper around the whole article, such as "sidebar-layout", is not boilerplate.
            is_wrapper = element.kind == "furniture" and element.wraps_content
            if element.kind in self._ranges and not is_wrapper:
                self._ranges[element.kind].append(
                    range(element.first, len(self._blocks))
                )
        return element.tag


def _get_covered_blocks(ranges: list[range]) -> set[int]:
    """Return the block indices in nested or disjoint ranges, given in element closing order."""
    covered: set[int] = set()
    for block_range in reversed(ranges):
        if block_range.start not in covered:
            covered.update(block_range)
    return covered
