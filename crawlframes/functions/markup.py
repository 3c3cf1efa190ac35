"""Extract text and links from HTML. Runs in Python workers because Spark has no built-in parser for malformed HTML.

A single regex tokenizes the page. Tags and attributes follow HTML5 syntax, but markup is only ignored inside comments,
scripts and styles, and self-closing tags don't open an element. Every branch also accepts the end of the input, so
matching takes linear time on any input.
"""

import re
from html import unescape
from html.entities import html5
from itertools import compress, count, pairwise

_WHITESPACE = " \t\n\f\r"
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?"""
# The preceding character determines the value syntax: double-quoted, single-quoted, missing or unquoted.
_HREF = r"""href(?![^\s/>=])(?:\s*+=\s*+["']?)?(?P<href>(?<=")[^"]*+|(?<=')[^']*+|(?<=f)|[^\s>]*+)["']?"""
_TAG_REST = rf"(?:>|(?:[\s/]*+{_ATTRIBUTE})*+[\s/]*+>?)"
# The remainder of a tag that is not self-closing.
_START_TAG_REST = rf"(?:[\s/]*+{_ATTRIBUTE})*+(?:[\s/]++(?<!/))?+(?:>|\Z)"
# Inside a script's '<!-- ... -->', a nested script element doesn't close the outer one.
_NESTED_SCRIPT = rf"<script{_NAME_END}.*?(?:</script{_NAME_END}|(?=-->)|\Z)"
_SCRIPT_COMMENT = rf"<!(?=--)(?:{_NESTED_SCRIPT}|(?!-->|</script{_NAME_END}).)*+"
# Common tags that don't affect the output. Consuming them with the preceding markup halves the token count.
_SKIPPABLE_TAGS = r"(?:<(?:/a|/?(?:li|ul|p|div|span|td|tr))>)*+"
_MARKUP = re.compile(
    rf"""<(?:
        a{_NAME_END} (?:[\s/]*+(?:{_HREF}|{_ATTRIBUTE}))* [\s/]*+>?
      | (?P<element>(?P<ends>/)?(?:pre|template|textarea)){_NAME_END} (?(ends){_TAG_REST}|{_START_TAG_REST})
      | script{_NAME_END} {_START_TAG_REST} (?:[^<]++|{_SCRIPT_COMMENT}|<(?!/script{_NAME_END}))*+
      | style{_NAME_END} {_START_TAG_REST} (?:[^<]++|<(?!/style{_NAME_END}))*+
      | /?[a-z][^\s/>]*+ {_TAG_REST}
      | !-- (?:-?>|.*?(?:--!?>|\Z))
      | [!?/] [^>]*+ >?
    ){_SKIPPABLE_TAGS}""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ENTITY = re.compile(
    r"&(?:#0*([0-9]+);?|#[xX]0*([0-9a-fA-F]+);?|([a-zA-Z][a-zA-Z0-9]*;?))"
)


class Page:
    """A tokenized HTML page: text segments interleaved with the three capture groups of ``_MARKUP``."""

    def __init__(self, html: str):
        self._pieces = _MARKUP.split(html)

    def hrefs(self) -> list[str]:
        """Return the ``href`` of every ``a`` element in document order."""
        return [
            _decode_entities(href) if "&" in href else href
            for href in self._pieces[1::4]
            if href is not None
        ]

    def text(self) -> str:
        """Return the page text used for keyword search."""
        segments = self._pieces[0::4]
        tags = self._pieces[2::4]
        boundaries = [*compress(count(), tags), len(tags)]
        text_parts = [
            _join_text_segments(segments[: boundaries[0] + 1], keep_blanks=False)
        ]
        depth = {"pre": 0, "template": 0, "textarea": 0}
        for index, next_index in pairwise(boundaries):
            tag_name = tags[index].lower().lstrip("/")
            depth[tag_name] = (
                max(0, depth[tag_name] - 1)
                if tags[index][0] == "/"
                else depth[tag_name] + 1
            )
            if not depth["template"]:
                keep_blanks = depth["pre"] + depth["textarea"] > 0
                text_parts.append(
                    _join_text_segments(
                        segments[index + 1 : next_index + 1], keep_blanks
                    )
                )
        return "".join(text_parts)


def _join_text_segments(segments: list[str], keep_blanks: bool) -> str:
    """Join text segments, collapsing whitespace-only ones to a newline or space unless ``keep_blanks`` is set."""
    texts = [
        _decode_entities(segment) if "&" in segment else segment
        for segment in segments
        if segment
    ]
    if not keep_blanks:
        texts = [
            text if text.lstrip(_WHITESPACE) else "\n" if "\n" in text else " "
            for text in texts
        ]
    return "".join(texts)


def _decode_entities(text: str) -> str:
    def decode(match: re.Match) -> str:
        decimal, hexadecimal, name = match.groups()
        if name:
            return html5.get(name) or unescape(match[0])
        # Truncation is safe: eight significant digits already exceed the maximum code point.
        code_point = int(decimal[:8]) if decimal else int(hexadecimal[:8], 16)
        return unescape(f"&#{code_point};") or chr(code_point)

    return _ENTITY.sub(decode, text)
