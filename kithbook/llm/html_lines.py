"""Parse HTML into lines of text, one per block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

_INVISIBLE_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Opening one of these implicitly closes the current element if it has the same tag.
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = frozenset("""
    address article blockquote body br caption center details div dl fieldset figcaption figure hr
    main ol p pre section summary table ul
    """.split()).union(_HEADING_TAGS, _ITEM_TAGS, _BOILERPLATE_TAGS)
# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    """.split())
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+")
# Names like "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|without)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block of text extracted from a page.

    ``kind`` identifies the block's path of tags and classes. ``depth`` is the number of enclosing
    blocks shared with the previous line. ``article`` is a positive id for the enclosing article,
    or 0 if there is none. ``is_furniture`` flags boilerplate.
    """

    text: str
    tag: str
    kind: int
    depth: int
    article: int
    is_furniture: bool


def parse_lines(html: str | None) -> list[Line]:
    """Return the visible text in document order, with entities decoded and whitespace collapsed.

    ``is_furniture`` is set for boilerplate: standalone links and anything the markup identifies as
    outside the article. Malformed HTML is parsed on a best-effort basis.
    """
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    return parser.lines()


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    kind: int = 0
    article: int = 0
    is_furniture: bool = False
    holds_headline: bool = False
    in_main: bool = False
    characters: int = 0


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._elements = [_Element("")]
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        self._kinds: dict[tuple, int] = {}
        self._blocks: list[tuple[str, _Element, int, bool]] = []
        self._parts: list[str] = []
        self._unseen: list[str] = []
        self._least_depth = 0
        self._in_link = self._has_link_text = self._has_plain_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if self._unseen and (
            self._unseen[0] in _INVISIBLE_TAGS or tag not in _BLOCK_TAGS
        ):
            if tag == self._unseen[0]:
                self._unseen.append(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()
            if tag not in ("br", "hr"):
                self._enter(tag, attributes)
        elif tag in _INVISIBLE_TAGS or (
            tag in ("a", "ins", "span") and _has_boilerplate_attributes(attributes)
        ):
            self._unseen.append(tag)
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unseen:
            self._unseen.pop()
        elif self._open_tags[tag] and not _INVISIBLE_TAGS.intersection(
            self._unseen[:1]
        ):
            self._end_line()
            while self._leave() != tag:
                pass
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._parts.append(data)
            self._has_plain_text |= not self._in_link and any(map(str.isalnum, data))
            self._has_link_text |= self._in_link

    def lines(self) -> list[Line]:
        self._end_line()
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.characters += element.characters
            element.parent.holds_headline |= element.holds_headline
        for element in elements:
            # An element containing the headline and most of the text is a content wrapper,
            # even if its tag or attributes suggest boilerplate.
            if element.holds_headline and 2 * element.characters > root.characters:
                element.is_furniture = False
            element.is_furniture |= element.parent.is_furniture
        if any(element.in_main and element.characters for element in elements):
            for element in self._elements:
                element.is_furniture |= not (element.in_main or element.article)
        return [
            Line(
                text,
                block.tag,
                block.kind,
                depth,
                block.article,
                block.is_furniture or is_link,
            )
            for text, block, depth, is_link in self._blocks
        ]

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        if self._open[-1].tag == "p":
            self._leave()
        if self._open[-1].tag == tag and tag in _ITEM_TAGS:
            self._leave()
        parent = self._open[-1]
        if tag == "article" and parent.article:
            # Treat a nested article as a comment on the outer article.
            is_boilerplate = True
        elif tag == "header" and (parent.article or parent.in_main):
            is_boilerplate = False
        else:
            is_boilerplate = tag in _BOILERPLATE_TAGS or (
                tag != "body" and _has_boilerplate_attributes(attributes)
            )
        path_key = (parent.kind, tag, attributes.get("class"))
        path_id = self._kinds.setdefault(path_key, len(self._kinds) + 1)
        article_id = parent.article or (len(self._elements) if tag == "article" else 0)
        element = _Element(
            tag, parent, path_id, article_id, is_boilerplate, tag in ("h1", "main")
        )
        element.in_main = parent.in_main or "main" in (tag, attributes.get("role"))
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._least_depth = min(self._least_depth, len(self._open))
        return tag

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._open[-1]
            is_prose = block.tag == "p" or block.tag in _HEADING_TAGS
            is_link = self._has_link_text and not self._has_plain_text and not is_prose
            self._blocks.append((text, block, self._least_depth, is_link))
            block.characters += len(text)
            self._least_depth = len(self._open)
        self._parts, self._unseen = [], []
        self._has_link_text = self._has_plain_text = False


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return False
    names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = _NAME_WORD.findall(_LAYOUT_NAME.sub("", names))
    return (
        not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
