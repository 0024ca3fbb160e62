"""Parse HTML into text lines and their enclosing elements using the standard library parser."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

from reelbook.llm.workers.element_names import ElementHint, naming_of

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements for prose structure and for page layout. Both kinds end the current line.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption hgroup".split()
)
_LAYOUT_TAGS = frozenset(
    """html body main article section div center address details summary table thead tbody tfoot
    tr td th nav menu header footer aside form fieldset legend dialog""".split()
)

# Elements without an end tag, and elements whose content is never part of an article.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """title script style noscript template svg canvas iframe object video audio button select
    textarea label""".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Input that breaks the parser: marked sections and character references too long to convert.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{1000,};?")

# The first pattern matches a `<` that does not open a complete tag, with balanced quotes, before
# the next `<`. The second is a fallback for malformed quoting and spares only tags without quotes.
_STRAY_BRACKETS = (
    re.compile(r"""<(?!!--|[A-Za-z/!?](?:[^<>"']|"[^<"]*+"|'[^<']*+')*+>)"""),
    re.compile(r"""<(?![A-Za-z/][^<>"']*+>)"""),
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `stop` (exclusive)."""

    tag: str
    classes: str
    parent: "Element | None"
    first: int
    stop: int = 0
    is_block: bool = True
    is_mute: bool = False
    naming: ElementHint = ElementHint.NONE
    is_article: bool = False


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with the number of tags since the previous line."""

    text: str
    n_link_chars: int
    n_tags: int
    block: Element

    @property
    def n_own_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.n_link_chars, 0)


class LineParser(HTMLParser):
    """An HTML parser that collects lines and blocks, tolerating unclosed and stray tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._naming_of = lru_cache(maxsize=4096)(naming_of)

    def parse(self, html: str) -> tuple[list[Line], list[Element]]:
        """Return a page's lines and block elements in document order, parents before children."""
        self.reset()
        self._open = [Element("html", "", None, 0)]
        self._block = self._open[0]
        self._blocks, self._lines = [self._block], []
        self._open_tags = Counter()
        self._pieces, self._n_link_chars, self._n_tags, self._n_mute = [], 0, 0, 0

        html = _OVERSIZED_CHAR_REFERENCE.sub(
            "\ufffd", _MARKED_SECTION.sub("<! [", html)
        )
        self.feed(html.removeprefix("\ufeff"))
        self._feed_unfinished_rest()
        self.close()
        while self._open:
            self._pop()
        return self._lines, self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in PROSE_TAGS or tag in _LAYOUT_TAGS
        if tag in ("br", "hr") or is_block:
            self._end_line()
        if is_block:
            self._imply_ends(tag)
        elif tag == "a":
            self._close("a")
        self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs}, is_block)

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        self._close(
            self._block.tag
            if tag in HEADING_TAGS and self._block.tag in HEADING_TAGS
            else tag
        )

    def handle_data(self, data: str) -> None:
        if not self._n_mute:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def _feed_unfinished_rest(self) -> None:
        """Escape unterminated tags and comments so they parse as text. Otherwise the parser stalls
        on them, and `close()` rescans the rest of the page for the end of each one."""
        for pattern in _STRAY_BRACKETS:
            if self.rawdata.startswith("<") and self.cdata_elem is None:
                head, separator, tail = self.rawdata.rpartition("-->")
                self.rawdata = ""
                self.feed(
                    pattern.sub(
                        "&lt;", head + separator + tail.replace("<!--", "&lt;!--")
                    )
                )

    def _push(self, tag: str, attributes: dict[str, str], is_block: bool) -> None:
        element = Element(
            tag, attributes.get("class", ""), self._block, len(self._lines)
        )
        element.is_block, element.is_mute = is_block, tag in _IGNORED_TAGS
        element.naming = self._naming_of(tag, "", "")
        element.is_article = tag in ("article", "main")
        if attributes:
            self._read_attributes(element, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._n_mute += element.is_mute
        if is_block:
            self._block = element
            self._blocks.append(element)

    def _read_attributes(self, element: Element, attributes: dict[str, str]) -> None:
        if element.tag in ("html", "body"):
            return
        role = attributes.get("role", "")
        style = attributes.get("style", "")
        # Skip code and headings to avoid false positives: syntax highlighting uses classes such as
        # `comment`, and a heading's id mirrors its text.
        is_code = self._open_tags["pre"] or self._open_tags["code"]
        if element.is_block and not is_code and element.tag not in HEADING_TAGS:
            names = f"{role} {element.classes}"
            element.naming = self._naming_of(
                element.tag, names, attributes.get("id", "")
            )
        element.is_mute |= "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
        element.is_article |= (
            role == "main" or attributes.get("itemprop") == "articleBody"
        )

    def _imply_ends(self, tag: str) -> None:
        if self._block.tag == "p" and self._n_mute == self._block.is_mute:
            self._close("p")
        while self._block.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._block.tag)

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def _pop(self) -> Element:
        element = self._open.pop()
        if element.is_block:
            self._end_line()
            self._block = element.parent
        self._open_tags[element.tag] -= 1
        self._n_mute -= element.is_mute
        element.stop = len(self._lines)
        return element

    def _end_line(self) -> None:
        if self._n_mute:
            return
        if text := " ".join("".join(self._pieces).split()):
            self._lines.append(
                Line(text, self._n_link_chars, self._n_tags, self._block)
            )
            self._n_tags = 0
        self._pieces, self._n_link_chars = [], 0
