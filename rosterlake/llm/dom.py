"""Parse an HTML page into a tree of block elements and their text blocks. Malformed markup never raises."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# Matches a comment, an element with non-text content, a start or end tag, or a declaration. Each may be truncated.
MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML element categories.
EMPTY_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr html head body".split()
)
BREAK_TAGS = frozenset("br hr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RUNNING_TEXT_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption".split()
)
BLOCK_TAGS = RUNNING_TEXT_TAGS | frozenset(
    """div section article main td center address details summary fieldset
    nav aside header footer form menu dialog""".split()
)
LANDMARK_TAGS = frozenset("nav aside footer menu dialog".split())
CONTROL_TAGS = frozenset(
    "form button select label svg canvas object audio video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are missing.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# ARIA roles and class/id keywords that mark the boilerplate around an article.
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu dialog alert".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead topbar footer sidebar aside widget related
    notice cookie cookies consent popup modal ad ads advert adverts advertisement banner promo sponsor sponsored
    newsletter subscribe signup login share social comment comments replies""".split()
)
SITE_HEADER_NAMES = frozenset(
    ["header", "site header", "main header", "top header", "global header"]
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``names`` holds its class and id words; ``is_furniture`` flags boilerplate based on its markup."""

    tag: str
    parent: "Element | None"
    names: str = ""
    is_furniture: bool = False
    children: list["Element"] = field(default_factory=list)

    def and_ancestors(self) -> Iterator["Element"]:
        """Yield this element, then its ancestors up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """Whitespace-normalized text between block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page, with its ``elements`` (parents first) and text ``blocks`` in document order.

    Inline elements are reduced to their text, or dropped if they are boilerplate. ``br`` and ``hr`` end a block.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Inline boilerplate is skipped without ending the enclosing block. The stack holds one tag per nesting level.
        self._skipped: list[str] = []
        self._skipped_within: Element | None = None
        parts = MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._skipped:
            self._pieces.append(unescape(text))
            self._link_chars += len(text.strip()) if self._in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BREAK_TAGS:
            self._end_block()
        elif tag in BLOCK_TAGS:
            self._start_block_element(tag, attributes)
        elif tag not in EMPTY_TAGS and not attributes.endswith((" /", '"/')):
            if tag in self._skipped[-1:]:
                self._skipped.append(tag)
            # Inside a code block, class names such as "comment" are only for syntax highlighting.
            elif (
                not (self._skipped or self._open["pre"])
                and _classify_element(tag, attributes)[1]
            ):
                self._skipped, self._skipped_within = [tag], self._current
            self._in_link |= tag == "a"

    def _start_block_element(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._current.tag == "p" or self._current.tag in IMPLICITLY_CLOSED_BY.get(
            tag, ()
        ):
            self._close_current()
        names, is_boilerplate = _classify_element(tag, attributes)
        # A header inside an article holds the headline, so don't treat it as a site header.
        if tag == "header" or names in SITE_HEADER_NAMES:
            is_boilerplate |= not (self._open["article"] or self._open["main"])
        element = Element(tag, self._current, names, is_boilerplate)
        self._current.children.append(element)
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            self._end_block()
            while self._open[tag] and self._close_current() != tag:
                continue
        elif tag in self._skipped[-1:]:
            self._skipped.pop()

    def _close_current(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if closed is self._skipped_within:
            self._skipped.clear()
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's class and id words, and whether its tag or attributes mark it as boilerplate."""
    is_boilerplate_tag = tag in LANDMARK_TAGS or tag in CONTROL_TAGS
    if not attributes:
        return "", is_boilerplate_tag
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attr_values.get("role", "").lower()
    names = " ".join(
        re.findall(
            "[A-Z]?[a-z]+|[A-Z]+",
            f"{attr_values.get('class', '')} {attr_values.get('id', '')}",
        )
    ).lower()
    # Avoid false positives: an article's classes often list its topics, and a heading's id repeats its text.
    has_boilerplate_name = tag not in (
        "article",
        "main",
        *HEADING_TAGS,
    ) and not BOILERPLATE_WORDS.isdisjoint(names.split())
    is_comment = tag == "article" and "comment" in names.split()
    is_hidden = (
        "hidden" in attr_values
        or HIDDEN_STYLE_PATTERN.search(attr_values.get("style", "")) is not None
    )
    return (
        names,
        is_boilerplate_tag
        or has_boilerplate_name
        or is_comment
        or is_hidden
        or role in BOILERPLATE_ROLES,
    )
