"""Parse an HTML page into text blocks and the containers that may hold its main content."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import filterfalse

# Tags grouped by role. Any other tag is inline, and its text is appended to the current block.
_CONTAINER_TAGS = frozenset(
    "main article section div center table td ul ol dl blockquote details figure".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select template noscript svg object".split()
)
_LINE_BREAK_TAGS = frozenset(
    "p br hr li dt dd tr th caption pre address summary figcaption h1 h2 h3 h4 h5 h6 body".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_BOILERPLATE_TAGS = frozenset(
    "button select template noscript svg object".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS | _BOILERPLATE_TAGS | _LINE_BREAK_TAGS
) - _INLINE_BOILERPLATE_TAGS
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# Keywords in a class, id or role that identify boilerplate. `_ARTICLE_NAME_PATTERN` does the same for the article.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:top|main|sub|side|site|page)?"
    r"(?:ads?|adsbygoogle|advert[a-z]*|sponsor[a-z]*|promo|banner|nav|navigation|menu|topbar|breadcrumbs?|pagination"
    r"|header|masthead|footer|contentinfo|sidebar|complementary|related|share|social|cookies?|consent|gdpr|notice|alert"
    r"|popup|modal|dialog|newsletter|subscribe|comments?|reply|replies|disqus)"
    r"(?:bar|box|list|links|area|slot|unit)?(?![a-z])"
)
# Modifier classes such as `tag-social` and `comments-open` describe an article's topics or settings, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"^(?:tag|category|topic)-|-(?:open|closed|enabled|disabled|free)$"
)
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?<![a-z-])(?:article|articlebody|post|entry|story)(?![a-z-])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|iframe)(?![^\s/>]).*?(?:</\1[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMBER_PATTERN = re.compile(r"\d+")

# As in browsers, elements nested deeper than this are flattened into their parent. Their text is kept.
_MAX_DEPTH = 128

# A container inherits this fraction of its children's scores, so the innermost one enclosing the text scores highest.
_SCORE_PROPAGATION_FACTOR = 0.7
_ARTICLE_BONUS = 2.0
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the block range `[first, last)`. `path` lists its tags and classes from the root."""

    tag: str
    path: str
    first: int
    is_furniture: bool = False
    is_article: bool = False
    is_named: bool = False
    is_header: bool = False
    holds_main: bool = False
    last: int = 0
    characters: int = 0
    linked: int = 0
    links: int = 0
    score: float = 0.0

    def is_apart_from(self, other: "Element") -> bool:
        return self.last <= other.first or other.last <= self.first


@dataclass
class Outline:
    """A page's text `blocks` with boilerplate removed, and its `containers`, innermost first and the root last.

    `levels` holds each block's heading level, or 0 if it is not a heading.
    """

    blocks: list[str] = field(default_factory=list)
    levels: list[int] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)

    def text(self, *containers: Element) -> str:
        """Join the containers' blocks in document order, including each block only once."""
        indices = {
            index
            for container in containers
            for index in range(container.first, container.last)
        }
        return " ".join(self.blocks[index] for index in sorted(indices))


def parse_outline(html: str) -> Outline:
    """Parse any string as HTML in linear time, tolerating unclosed and unmatched tags."""
    parser, position = _OutlineParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        start = match.start()
        if start > position:
            parser.add_text(html[position:start])
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _OutlineParser:
    """Tracks open container and boilerplate elements on a stack, and scores or discards each as it closes."""

    def __init__(self):
        self.outline = Outline()
        self.stack = [Element("", "", 0)]
        # Per stack entry: the number of containers closed before it opened, and counts of untracked tags open in it.
        self.closed_before = [0]
        self.untracked = [Counter()]
        self.pieces: list[str] = []
        self.level = 0
        self.in_link = False
        self.muted = 0

    def add_text(self, text: str) -> None:
        if not self.muted:
            self.pieces.append(unescape(text))
            if self.in_link:
                link_chars = len(self.pieces[-1].strip())
                self.stack[-1].linked += link_chars
                self.stack[-1].score -= link_chars

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            # Implied end tags: a paragraph closes at the next block, and an item or cell at the next tag of its type.
            if (
                self.stack[-1].tag == "p"
                and tag != "br"
                or self.stack[-1].tag == tag in ("li", "td", "tr", "dd", "dt")
            ):
                self._pop()
            self._end_block()
            if tag != "br":
                self.level = _HEADING_LEVELS.get(tag, 0)
        elif tag == "a":
            self.in_link = "href" in attributes.lower()
            self.stack[-1].links += self.in_link
        if (
            tag in _VOID_TAGS
            or tag in ("html", "body")
            or attributes.endswith("/")
            and tag not in _BLOCK_TAGS
        ):
            return
        if (
            tag == "main"
            or tag == "h1"
            and any(element.is_article for element in self.stack)
        ):
            self._mark_main(tag)
        if (attributes or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS) and len(
            self.stack
        ) < _MAX_DEPTH:
            element = _build_element(
                tag, attributes, self.stack[-1], len(self.outline.blocks)
            )
            if element.is_furniture or tag in _CONTAINER_TAGS:
                self.stack.append(element)
                self.closed_before.append(len(self.outline.containers))
                self.untracked.append(Counter())
                self.muted += tag not in _BLOCK_TAGS
                return
        self.untracked[-1][tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.level = 0
        elif tag == "a":
            self.in_link = False
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.untracked[depth].get(tag):
                self.untracked[depth][tag] -= 1
                while (
                    len(self.stack) > depth + 1
                    and self.stack[-1].tag not in _BLOCK_TAGS
                ):
                    self._pop()
                return
            if self.stack[depth].tag == tag:
                while len(self.stack) > depth:
                    self._pop()
                return

    def finish(self) -> Outline:
        while self.stack:
            self._pop()
        return self.outline

    def _mark_main(self, tag: str) -> None:
        """Mark the ancestors of `<main>`, or of an article with a headline, so they are never dropped as boilerplate."""
        if tag == "h1" and any(
            element.tag in ("aside", "footer") for element in self.stack
        ):
            return
        for element in self.stack:
            if tag == "h1" and element.is_article:
                return
            element.holds_main = True

    def _end_block(self) -> None:
        if self.pieces and not self.muted:
            block = " ".join("".join(self.pieces).split())
            self.pieces.clear()
            if block:
                self._add_block(block, self.level)

    def _add_block(self, block: str, level: int) -> None:
        self.outline.blocks.append(block)
        self.outline.levels.append(level)
        self.stack[-1].characters += len(block)
        self.stack[-1].score += len(block)

    def _discard(self, element: Element, first_container: int) -> None:
        """Drop a boilerplate element's contents, keeping the headline if it is an article's own header."""
        outline, start = self.outline, element.first
        headings = [
            (block, level)
            for block, level in zip(outline.blocks[start:], outline.levels[start:])
            if level
        ]
        del (
            outline.blocks[start:],
            outline.levels[start:],
            outline.containers[first_container:],
        )
        if (
            headings
            and element.is_header
            and any(ancestor.is_article for ancestor in self.stack)
        ):
            top_level = min(level for _, level in headings)
            for block, level in headings:
                if level == top_level:
                    self._add_block(block, level)

    def _follows_its_headline(self, element: Element) -> bool:
        """Check whether an element starts without a heading, directly after an `<h1>` in the same top-level element."""
        shares_ancestor = len(self.stack) > 1 and self.stack[1].first < element.first
        return shares_ancestor and self.outline.levels[
            element.first - 1 : element.first + 1
        ] == [1, 0]

    def _pop(self) -> None:
        is_inline = len(self.stack) > 1 and self.stack[-1].tag not in _BLOCK_TAGS
        if not is_inline:
            self._end_block()
            self.in_link = False
        element = self.stack.pop()
        first_container = self.closed_before.pop()
        self.untracked.pop()
        self.muted -= is_inline
        is_menu = (
            element.links >= _MENU_LINKS
            and element.linked >= _MENU_LINK_SHARE * element.characters
        )
        if (
            self.stack
            and not element.holds_main
            and (element.is_furniture or is_menu and not element.is_article)
        ):
            self._discard(element, first_container)
            return
        element.first -= self._follows_its_headline(element)
        element.last = len(self.outline.blocks)
        self.outline.containers.append(element)
        if self.stack:
            parent = self.stack[-1]
            parent.characters += element.characters
            parent.linked += element.linked
            parent.links += element.links
            inherits_full_score = parent.is_article or element.tag not in (
                "main",
                "article",
                "div",
                "td",
            )
            parent.score += element.score * (
                1 if inherits_full_score else _SCORE_PROPAGATION_FACTOR
            )
        if element.is_article or element.tag == "main":
            element.score *= _ARTICLE_BONUS


def _build_element(
    tag: str, attributes: str, parent: Element, first_block: int
) -> Element:
    """Build and classify an element. Its path segment is its tag and first class or id, with numbers masked."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in _HEADING_LEVELS:
        # Ignore a heading's id, which is an anchor generated from its text.
        attrs.pop("id", None)
    raw_names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = raw_names.lower().split()
    role_names = filterfalse(
        _MODIFIER_NAME_PATTERN.search,
        _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", raw_names).lower().split(),
    )
    boilerplate_markers = set(_BOILERPLATE_NAME_PATTERN.findall(" ".join(role_names)))
    if tag in _BOILERPLATE_TAGS:
        boilerplate_markers.add(tag)
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "").lower()
    ):
        boilerplate_markers.add("hidden")
    path_segment = f"{tag}.{_NUMBER_PATTERN.sub('#', names[0])}" if names else tag
    return Element(
        tag,
        f"{parent.path}/{path_segment}",
        first_block,
        is_furniture=bool(boilerplate_markers),
        is_article=tag == "article" or any(map(_ARTICLE_NAME_PATTERN.search, names)),
        is_named=bool(names) or tag in ("article", "section"),
        is_header=boilerplate_markers == {"header"},
        holds_main=tag == "main",
    )
