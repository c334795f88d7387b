"""Lenient HTML parser that builds a tree of block elements and their text."""

import html
import re
from collections import Counter

import xxhash

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp
    rt ruby s samp small span strike strong sub sup time tt u var""".split()
)
# Elements that contain no readable text and do not split the surrounding text block.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist map object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1[^>]*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# A numeric character reference far outside the Unicode range, which Python may fail to parse.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A block element whose `content` holds child elements and text blocks in document order.

    `names` concatenates the class, id and role. `size` is the subtree's character count, `linked`
    is the count of those inside links, and `digest` is a hash of the subtree's tags and text.
    """

    __slots__ = ("content", "digest", "linked", "names", "parent", "size", "tag")

    def __init__(self, tag: str, names: str, parent: "Element | None"):
        self.tag = tag
        self.names = names
        self.parent = parent
        self.content: list[Element | str] = []
        self.size = self.linked = self.digest = 0

    def children(self) -> list["Element"]:
        return [item for item in self.content if not isinstance(item, str)]


def parse(markup: str) -> list[Element]:
    """Parse HTML and return the root followed by every element containing text, in pre-order."""
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP_PATTERN.split(
        _OVERLONG_CHARREF_PATTERN.sub("\ufffd", markup)
    )
    builder.add_text(leading_text)
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    root, *elements = builder.elements
    for element in reversed(elements):
        if element.size:
            parts = (
                x if isinstance(x, str) else f"{x.digest:x}" for x in element.content
            )
            element.digest = (
                xxhash.xxh3_64_intdigest("\0".join([element.tag, *parts])) - 2**63
            )
            element.parent.size += element.size
            element.parent.linked += element.linked
    return [root, *(element for element in elements if element.size)]


class _TreeBuilder:
    def __init__(self) -> None:
        self.current = Element("", "", None)
        self.elements = [self.current]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0
        # The tag of the inline element being skipped, and the nesting depth of that tag.
        self._skipped, self._skip_depth = "", 0

    def add_text(self, text: str) -> None:
        if not self._skip_depth:
            self._pieces.append(html.unescape(text))
            if self._in_link:
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                self.current.content.append(block)
                self.current.size += len(block)
                self.current.linked += min(self._linked, len(block))
            self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._skip_depth:
                self.end_block()
            return
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if self._skip_depth:
            self._skip_depth += tag == self._skipped
        elif tag in _SKIPPED_TAGS or (is_hidden and tag in _INLINE_TAGS):
            self._skipped, self._skip_depth = tag, int(not attributes.endswith("/"))
        elif tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
        else:
            self.end_block()
            while self._ends_current(tag):
                self._close()
            child = Element(tag, "hidden" if is_hidden else names, self.current)
            self.current.content.append(child)
            self.elements.append(child)
            self.current = child
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if self._skip_depth and tag == self._skipped:
            self._skip_depth -= 1
        elif (
            self._skip_depth
            and self._skipped in _SKIPPED_TAGS
            and tag not in ("p", "form", "body")
        ):
            return
        elif tag == "a":
            self._in_link = False
        elif self._open[tag] or tag == "p":
            self._skip_depth = 0
            self.end_block()
            while self._open[tag] and self._close() != tag:
                pass

    def _ends_current(self, tag: str) -> bool:
        open_tag = self.current.tag
        unclosed_heading = open_tag in HEADINGS and (tag in HEADINGS or tag == "p")
        return (
            open_tag == "p"
            or unclosed_heading
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _close(self) -> str:
        closed, self.current = self.current, self.current.parent
        self._open[closed.tag] -= 1
        self._in_link = False
        return closed.tag


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-separated class, id and role, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return (
        names,
        is_hidden or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")) is not None,
    )
