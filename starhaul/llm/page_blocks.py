"""Split a web page into leaf text blocks (text not interrupted by a block element) and extract their features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
FORMAT_TAGS = frozenset(
    "b big code em font i s small strike strong sub sup tt u".split()
)

# Block tags that structure text within a container but are not containers themselves.
_FLOW_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# (group, scope tags): a start tag closes an open element of the same group, unless a scope tag lies between them.
_IMPLIED_END_TAGS = (
    ({"li"}, {"ul", "ol", "menu"}),
    ({"dd", "dt"}, {"dl"}),
    ({"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"table"}),
    ({"a"}, set()),
)

# Tags and class, id and role keywords that commonly identify page zones.
ZONE_TAGS = {
    "article": "article",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
ZONE_WORDS = {
    "comments": "comment comments commentlist reply replies responses discussion reviews feedback",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice alert popup modal overlay paywall disclaimer",
    "form": "newsletter subscribe signup login search",
    "teaser": "related recommended popular trending share sharing social tags",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager skip",
    "sidebar": "sidebar side aside widget rail complementary",
    "footer": "footer foot bottom copyright legal contentinfo",
    "header": "header masthead topbar banner",
    "content": "article content main post entry story prose",
}
_WORD_TO_ZONE = {
    word: zone for zone, words in ZONE_WORDS.items() for word in words.split()
}
_MAIN_ZONES = frozenset({"article", "content"})

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|rights reserved|privacy|subscribe|newsletter|sign up|log in|advertis|sponsor"
)
_SENTENCE_ENDS = '.!?…。"”'

# Link types describe how a block relates to the previous block.
NUM_LINK_TYPES = 3
_FIRST_BLOCK, SAME_CONTAINER, OTHER_CONTAINER = range(NUM_LINK_TYPES)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its inherited state. Its subtree spans the preorder indices ``number`` to ``last``."""

    tag: str
    block_tag: str = "body"
    number: int = 0
    last: float = float("inf")
    container: "Element | None" = None
    parent_container: "Element | None" = None
    tags: frozenset[str] = frozenset()
    zones: frozenset[str] = frozenset()
    nearest_zone: str = "none"
    is_link: bool = False
    is_unseen: bool = False

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last


class Block(NamedTuple):
    """A text block with its link density and the innermost element enclosing its start."""

    text: str
    link_share: float
    element: Element


def parse_text_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser rejects unknown marked sections. Treat them as comments, as browsers do.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


def is_declared_main(block: Block) -> bool:
    """Return whether a block is in an ``<article>`` and in no non-content zone. An ``<h1>`` may be in a header."""
    other_zones = block.element.zones - _MAIN_ZONES
    is_headline = block.element.block_tag == "h1" and other_zones == {"header"}
    return "article" in block.element.zones and (not other_zones or is_headline)


def block_link_types(blocks: list[Block]) -> list[int]:
    """Return each block's link type relative to the previous block."""
    containers = [block.element.container for block in blocks]
    link_types = [
        SAME_CONTAINER if a is b else OTHER_CONTAINER
        for a, b in zip(containers, containers[1:], strict=False)
    ]
    return [_FIRST_BLOCK, *link_types][: len(blocks)]


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return per-block features: ancestors, text shape, and position relative to the headline and densest container."""
    content_blocks = [
        block for block in blocks if not block.element.zones - _MAIN_ZONES
    ] or blocks
    article_blocks = [block for block in blocks if is_declared_main(block)]
    has_article = any(block.element.block_tag == "h1" for block in article_blocks)
    non_link_chars = Counter()
    for block in article_blocks if has_article else content_blocks:
        non_link_chars[block.element.container] += len(block.text) * (
            1 - block.link_share
        )
    densest_container = max(non_link_chars, key=non_link_chars.get, default=None)
    headlines = [block for block in blocks if block.element.block_tag == "h1"]
    headline = max(reversed(headlines), key=_headline_rank, default=None)

    all_features = []
    for block in blocks:
        element, text = block.element, block.text
        length_bucket = f"length={min(len(text).bit_length(), 10)}"
        link_bucket = f"links={min(int(block.link_share * 4 + 0.99), 4)}"
        densest_relation = f"densest={_relation(densest_container, element)}"
        headline_relation = f"headline={_relation(headline.element.container, element) if headline else 'missing'}"
        features = [
            "bias",
            f"tag={element.block_tag}",
            f"nearest={element.nearest_zone}",
            length_bucket,
            link_bucket,
        ]
        features += [
            densest_relation,
            headline_relation,
            f"{densest_relation},{headline_relation}",
        ]
        features += [f"in={tag}" for tag in sorted(element.tags)] + [
            f"zone={zone}" for zone in sorted(element.zones)
        ]
        flags = {
            "declared": is_declared_main(block),
            "outside_article": has_article and not is_declared_main(block),
            "side_part": element.nearest_zone not in (*_MAIN_ZONES, "none"),
            "is_headline": block is headline,
            "before_headline": headline is not None
            and element.number < headline.element.number,
            "sentence": text[-1] in _SENTENCE_ENDS,
            "stock_wording": len(text) < 200
            and bool(_BOILERPLATE_PATTERN.search(text.lower())),
        }
        all_features.append(
            features + [name for name, is_set in flags.items() if is_set]
        )
    return all_features


def _headline_rank(block: Block) -> tuple[bool, ...]:
    zones = block.element.zones
    return bool(zones & _MAIN_ZONES), not zones - _MAIN_ZONES, block.link_share < 0.5


def _relation(container: Element, element: Element) -> str:
    if element.container is container:
        return "child"
    if container.holds(element):
        return "inside"
    parent = container.parent_container
    return (
        "beside"
        if parent is not None and parent.number and parent.holds(element)
        else "outside"
    )


class _BlockParser(HTMLParser):
    """Parser that collects text blocks, tracking a stack of open elements and handling omitted end tags."""

    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        root.container = root
        self.blocks: list[Block] = []
        self._stack = [root]
        self._depths: dict[str, list[int]] = {}
        self._elements = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._owner: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in FORMAT_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._close_nearest({"p"}, NON_CONTENT_TAGS)
            self._break_flow()
        for group, scope_tags in _IMPLIED_END_TAGS:
            if tag in group:
                self._close_nearest(group, scope_tags)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._stack))
            self._stack.append(self._child(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        self._close_nearest({tag}, ())

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_unseen:
            return
        self._pieces.append(data)
        self._linked += len(data.strip()) if element.is_link else 0
        if data.strip() and (
            self._owner is None or element.number < self._owner.number
        ):
            self._owner = element

    def end_block(self) -> None:
        """Flush the buffered text into a new block."""
        if self._owner is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, min(self._linked / len(text), 1.0), self._owner)
            )
        self._pieces, self._linked, self._owner = [], 0, None

    def _break_flow(self) -> None:
        if not self._stack[-1].is_unseen:
            self.end_block()

    def _innermost(self, tags) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_nearest(self, tags, scope_tags) -> None:
        depth = self._innermost(tags)
        if not depth or self._innermost(scope_tags) > depth:
            return
        while len(self._stack) > depth:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._break_flow()
            element = self._stack.pop()
            element.last = self._elements
            self._depths[element.tag].pop()

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._stack[-1]
        zone = _infer_zone(tag, attributes)
        is_block = tag in BLOCK_TAGS
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self._elements += 1
        element = Element(
            tag=tag,
            block_tag=tag if is_block else parent.block_tag,
            number=self._elements,
            container=parent.container,
            parent_container=parent.container,
            tags=parent.tags | {tag} if is_block else parent.tags,
            zones=parent.zones | {zone} if zone else parent.zones,
            nearest_zone=zone or parent.nearest_zone,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
            is_unseen=parent.is_unseen or is_hidden or tag in NON_CONTENT_TAGS,
        )
        if is_block and tag not in _FLOW_TAGS:
            element.container = element
        return element


def _infer_zone(tag: str, attributes: dict[str, str | None]) -> str | None:
    """Infer an element's page zone. A semantic tag takes precedence unless the attributes mark a user comment."""
    if not attributes:
        return ZONE_TAGS.get(tag)
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    matched_zones = {
        _WORD_TO_ZONE.get(word.lower())
        for word in _NAME_TOKEN_PATTERN.findall(attribute_text)
    }
    if (
        tag in ZONE_TAGS
        and "comment" not in attribute_text.lower().replace("-", " ").split()
    ):
        return ZONE_TAGS[tag]
    return next((zone for zone in ZONE_WORDS if zone in matched_zones), None)
