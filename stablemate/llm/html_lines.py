"""Parse an HTML page into lines of text, one per block element, each classified by its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line kinds inferred from markup: unclassified, article content, or boilerplate around the article.
UNMARKED = "unmarked"
PROSE = "prose"
FURNITURE = "furniture"

# Tag categories, based on the HTML standard.
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object select textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu aside footer form dialog".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section header div ul ol dl table tr figure details summary".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | frozenset("address center fieldset hgroup hr".split())
)
_SIBLING_CLOSED_TAGS = frozenset("li dt dd td th tr".split())

# ARIA roles, and keywords in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert menu".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs masthead "
    "footer sidebar related share social cookie cookies consent notice popup newsletter comment comments".split()
)
# Class names that describe an article's state or topic, such as has-sidebar or tag-cookies.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)


class Line(NamedTuple):
    """The text of a block element, with character references decoded and whitespace collapsed."""

    text: str
    kind: str


def parse_page(html: str | None) -> tuple[str, list[Line]]:
    """Return a page's title and visible lines. Malformed HTML is accepted: unclosed elements end with their parents."""
    parser = _PageParser()
    parser.feed((html or "").replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    return parser.title, parser.lines


class _Element(NamedTuple):
    tag: str
    is_hidden: bool
    in_article: bool
    kind: str


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title, self.lines = "", []
        self._open = [_Element("", False, False, UNMARKED)]
        self._open_tags = Counter()
        self._parts, self._kind = [], UNMARKED

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self.end_line()
        if tag in _BLOCK_TAGS and not self._open[-1].is_hidden:
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS:
            self._open.append(_create_child_element(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._parts.append(data)
            self._kind = element.kind
        elif element.tag == "title":
            self.title = self.title or data.strip()

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(Line(text, self._kind))
        self._parts = []

    def _close(self, tag: str) -> None:
        open_count = self._open_tags.get(tag)
        while open_count and self._open_tags[tag] == open_count:
            self._open_tags[self._open.pop().tag] -= 1


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    is_hidden = parent.is_hidden or tag in _INVISIBLE_TAGS or "hidden" in attributes
    if tag == "main" or attributes.get("role") == "main":
        return _Element(tag, is_hidden, True, PROSE)
    if parent.kind == FURNITURE or _is_boilerplate(parent, tag, attributes):
        # Inline boilerplate cannot be removed later by dropping its whole line, so hide it here.
        return _Element(
            tag,
            is_hidden or (parent.kind != FURNITURE and tag not in _BLOCK_TAGS),
            False,
            FURNITURE,
        )
    if tag == "article" or (parent.in_article and tag in _PROSE_TAGS):
        return _Element(tag, is_hidden, True, PROSE)
    return _Element(
        tag,
        is_hidden,
        parent.in_article,
        UNMARKED if tag in _BLOCK_TAGS else parent.kind,
    )


def _is_boilerplate(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> bool:
    if (
        tag in _BOILERPLATE_TAGS
        or tag == "button"
        or (tag == "header" and not parent.in_article)
    ):
        return True
    if tag in ("html", "body") or attributes.keys().isdisjoint(("class", "id", "role")):
        return False
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
    )
    tokens = set(re.findall("[a-z0-9]+", names))
    is_page_header = "header" in tokens and not parent.in_article
    return (
        is_page_header
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
    )
