"""Parse an HTML page into a list of text blocks, each linked to its node in the element tree."""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from crawlframes.llm.page_marks import CAPTION, is_inline_boilerplate

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements that delimit a text block.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements that contain code, metadata, controls or fallback content rather than body text.
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
# Void elements and document-level elements.
_VOID_AND_ROOT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "p": HEADINGS,
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
# Characters that separate links in a menu.
_SEPARATORS = " \t\r\n\xa0|/>»›·•-–"
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits, so long character references are truncated.
# Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds its class, id, role and other hints about its purpose."""

    tag: str
    names: str
    parent: "Element | None"
    depth: int


@dataclass(slots=True)
class Block:
    """Decoded, whitespace-normalized text between block-level tags. ``link_share`` is the fraction inside links."""

    text: str
    link_share: float
    element: Element


class Layout(NamedTuple):
    """A page's title, its elements (parents before children), and its non-empty blocks in document order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_layout(html: str) -> Layout:
    """Parse a page, tolerating malformed markup. One ``<br>`` becomes a space, and two in a row end a block."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return Layout(" ".join(parser.title.split()), parser.elements, parser.blocks)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.elements = [Element("body", "", None, 0)]
        self.blocks = []
        self._element = self.elements[0]
        self._open_counts = dict.fromkeys(_BLOCK_TAGS, 0)
        self._texts = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._unseen_tag = None
        self._open_unseen = {}
        self._hidden_from = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unseen_tag:
            self._open_unseen[tag] = self._open_unseen.get(tag, 0) + 1
        elif tag in _BLOCK_TAGS:
            self._open(tag, dict(attrs))
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        elif (
            tag in _NON_TEXT_TAGS
            or tag not in _VOID_AND_ROOT_TAGS
            and _is_excluded(tag, dict(attrs))
        ):
            self._unseen_tag, self._open_unseen = tag, {tag: 1}
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen.get(tag):
            self._open_unseen[tag] -= 1
            self._unseen_tag = (
                self._unseen_tag if self._open_unseen[self._unseen_tag] else None
            )
        elif tag in _BLOCK_TAGS and (self._open_counts[tag] or not self._unseen_tag):
            # Closing a block also closes any skipped element left open inside it.
            self._unseen_tag = None
            self._end_block()
            target_count = self._open_counts[tag] - 1
            while self._open_counts[tag] > target_count >= 0:
                self._close()
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag and not self._hidden_from:
            self._texts.append(data)
            if self._in_link:
                self._linked += len(data.strip())
            elif self._linked and not data.strip(_SEPARATORS):
                self._linked += min(len(data), 3)
            self._after_break &= data.isspace()
        elif self._unseen_tag == "title":
            self.title += data

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse '<![' as a comment, as HTML requires. The base implementation fails on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        # Any unparsed input is either text or markup truncated at the end of the page. Flush only text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def _open(self, tag: str, attrs: dict) -> None:
        self._end_block()
        while self._element.tag == "p" or self._element.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        names = _extract_names(attrs) if attrs else ""
        self._element = Element(tag, names, self._element, self._element.depth + 1)
        self.elements.append(self._element)
        self._open_counts[tag] += 1
        if attrs and not self._hidden_from and _is_hidden(attrs):
            self._hidden_from = self._element

    def _close(self) -> None:
        self._hidden_from = (
            None if self._hidden_from is self._element else self._hidden_from
        )
        self._in_link &= self._element.tag not in ("li", "nav", "td")
        self._open_counts[self._element.tag] -= 1
        self._element = self._element.parent

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._element)
                )
            self._texts, self._linked = [], 0


def _extract_names(attrs: dict) -> str:
    """Join the attributes that hint at an element's purpose. ``aria-label`` is free text, so only captions count."""
    names = list(map(attrs.get, _NAMING_ATTRIBUTES))
    if CAPTION.fullmatch(label := attrs.get("aria-label") or ""):
        names.append(label)
    names += (name for name in attrs if f"{name}-".startswith("data-ad-"))
    return " ".join(filter(None, names))


def _is_excluded(tag: str, attrs: dict) -> bool:
    classes = attrs.get("class") or ""
    return (
        _is_hidden(attrs)
        or bool(classes or "-" in tag)
        and is_inline_boilerplate(tag, classes)
    )


def _is_hidden(attrs: dict) -> bool:
    return (
        "hidden" in attrs
        or "style" in attrs
        and bool(_HIDDEN_STYLE.search(attrs["style"] or ""))
    )
