"""Parse a page's HTML into blocks of visible text, each labelled with the role implied by its markup.

Malformed HTML is common, so parsing never fails: unmatched end tags are ignored, and unclosed elements
are closed with their parent. Runtime is linear in the length of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    """The page region that contains a block. Main text is extracted from the page's highest-ranked zone."""

    FURNITURE = 0
    ARTICLE_IN_FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


# HTML elements, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe template".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set("audio button canvas datalist map object select svg video".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_SIBLING_TAGS = set("dd dt li td th tr".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = """address article blockquote body caption center details div dl fieldset figcaption figure hgroup hr
    html legend main ol p pre section summary table tbody tfoot thead ul"""
_ROOT_TAG = "#document"
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _SIBLING_TAGS
    | _HEADING_TAGS
    | {_ROOT_TAG, *_CONTAINER_TAGS.split()}
)

# Keywords in class names, ids and roles that commonly mark the boilerplate around an article.
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu
    menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAMES = ("article", "entry", "post", "story")
# Modifier classes such as "has-sidebar" or "tag-social" describe the article, not a page region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
            | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class Outline:
    """A page's visible text, with character references decoded and whitespace collapsed to single spaces."""

    blocks: list[str] = field(default_factory=list)
    zones: list[int] = field(default_factory=list)
    # Indices of the blocks that are top-level headings.
    titles: list[int] = field(default_factory=list)
    # The half-open block index range of each element that contains multiple blocks, innermost first.
    containers: list[tuple[int, int]] = field(default_factory=list)


def parse_outline(html: str) -> Outline:
    parser = _PageParser()
    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, name, attributes = markup.groups()
        if is_end_tag:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(html[position:])
    parser.close(_ROOT_TAG)
    return parser.outline


class _Element(NamedTuple):
    name: str
    zone: Zone
    heading_zone: Zone
    is_hidden: bool
    first_block: int


class _PageParser:
    """Tracks the stack of open elements and builds the outline as a page is parsed."""

    def __init__(self) -> None:
        self.outline = Outline()
        self._stack = [_Element(_ROOT_TAG, Zone.UNMARKED, Zone.UNMARKED, False, 0)]
        self._open: dict[str, int] = defaultdict(int, {_ROOT_TAG: 1})
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            # Truncate numeric references: Python rejects thousands of digits, and eight are already out of range.
            self._parts.append(
                unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._open["a"]:
                self._linked += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                zone = self._stack[-1].zone
                is_link_list = (
                    zone == Zone.UNMARKED
                    and 2 * self._linked > len(text)
                    and not self._open["h1"]
                )
                if self._open["h1"]:
                    self.outline.titles.append(len(self.outline.blocks))
                self.outline.blocks.append(text)
                self.outline.zones.append(Zone.FURNITURE if is_link_list else zone)
            self._parts, self._linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
            if name in _SIBLING_TAGS and self._stack[-1].name == name:
                self.close(name)
        elif name == "br":
            self.add_text(" ")
        if name in _VOID_TAGS or (
            name not in _BLOCK_TAGS and name != "a" and attributes.endswith("/")
        ):
            return
        _, zone, heading_zone, is_hidden, _ = self._stack[-1]
        declared_zone, hides_text = _classify_element(name, attributes)
        if name in _HEADING_TAGS and declared_zone != Zone.FURNITURE:
            zone = heading_zone
        elif declared_zone == Zone.FURNITURE:
            # An article's header contains its title, so headings there keep the enclosing zone.
            tag = (name + attributes).lower()
            is_article_header = "header" in tag and (
                zone >= Zone.MAIN or any(word in tag for word in _ARTICLE_NAMES)
            )
            zone, heading_zone = declared_zone, (
                zone if is_article_header else declared_zone
            )
        elif declared_zone == Zone.ARTICLE:
            # A nested article is a reader comment or a teaser.
            is_aside = zone < Zone.UNMARKED or (
                name == "article" and self._open["article"]
            )
            zone = heading_zone = (
                Zone.ARTICLE_IN_FURNITURE if is_aside else declared_zone
            )
        elif declared_zone == Zone.MAIN:
            zone = heading_zone = max(zone, declared_zone)
        self._stack.append(
            _Element(
                name,
                zone,
                heading_zone,
                is_hidden or hides_text,
                len(self.outline.blocks),
            )
        )
        self._open[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._open[name] - 1
        while 0 <= target_depth < self._open[name]:
            if self._stack[-1].name in _BLOCK_TAGS:
                self.end_block()
            element = self._stack.pop()
            self._open[element.name] -= 1
            if (
                element.name in _BLOCK_TAGS
                and len(self.outline.blocks) > element.first_block + 1
            ):
                self.outline.containers.append(
                    (element.first_block, len(self.outline.blocks))
                )


@lru_cache(maxsize=1024)
def _classify_element(name: str, attributes: str) -> tuple[Zone | None, bool]:
    """Return the zone that an element declares, if any, and whether it hides its text."""
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    hides_text = (
        name in _IGNORED_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    if name not in _BLOCK_TAGS or name in ("html", "body"):
        return None, hides_text
    if name == "main" or attrs.get("role") == "main":
        return Zone.MAIN, hides_text
    # Ignore a heading's id, which is usually a slug of its text.
    hint_keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
    hint_text = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attrs.get(hint_key, "") for hint_key in hint_keys)
    )
    if name in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(
        re.findall("[a-z]+", hint_text)
    ):
        return Zone.FURNITURE, hides_text
    return (
        Zone.ARTICLE if name == "article" or attrs.get("role") == "article" else None
    ), hides_text
