"""Lenient single-pass HTML tokenizer that produces a flat sequence of tags and text runs.

All visible text is tokenized. Only content that a browser would not render as text is dropped.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by parsing and rendering behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.I) for name in _RAW_TEXT_TAGS
}
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    """A text run, or a tag if `n_words` is None. `element` is the index of its element."""

    text: str
    n_words: int | None
    element: int


@dataclass(slots=True)
class Element:
    """An HTML element spanning the token range [`first`, `end`), including its descendants.

    `block` is the index of the nearest enclosing non-inline element, which may be this one.
    """

    name: str
    attributes: dict[str, str]
    parent: int
    block: int
    in_link: bool
    hidden: bool
    first: int
    end: int = 0

    def holds(self, other: "Element") -> bool:
        return self.first <= other.first < self.end


class Page:
    """A parsed page with `tokens` and `elements` in document order.

    Unclosed and unmatched tags are tolerated. Element 0 is the document root and has an empty
    sentinel token at each end.
    """

    def __init__(self, source: str):
        self.tokens: list[Token] = [Token("", 0, 0)]
        self.elements = [Element("", {}, 0, 0, False, False, 0)]
        self._current = 0
        self._n_open: Counter[str] = Counter()
        position = 0
        while markup := _MARKUP.search(source, position):
            self._text(source[position : markup.start()])
            position = markup.end()
            closing_slash, name, raw_attributes = markup.groups()
            if not name:
                continue
            name = name.lower()
            if closing_slash:
                self._close(name)
            elif name not in _RAW_TEXT_TAGS:
                self._open(name, raw_attributes)
            elif not raw_attributes.endswith("/"):
                end_tag = _RAW_TEXT_ENDS[name].search(source, position)
                position = end_tag.end() if end_tag else len(source)
        self._text(source[position:])
        while self._current:
            self._pop()
        self._emit("", 0)
        self.elements[0].end = len(self.tokens)

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        if text:
            self._emit(text, len(text.split()))

    def _open(self, name: str, raw_attributes: str) -> None:
        enclosing = self.elements[self._current]
        if (
            name not in INLINE_TAGS
            and name not in _VOID_TAGS
            and name not in _NON_TEXT_TAGS
        ):
            if self.elements[enclosing.block].name == "p":
                self._close("p")
        if self.elements[self._current].name == name and name in _SIBLING_CLOSED_TAGS:
            self._pop()
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self.elements[self._current]
        index = len(self.elements)
        block = parent.block if name in INLINE_TAGS else index
        hidden = parent.hidden or _is_hidden(name, attributes)
        in_link = parent.in_link or (name == "a" and "href" in attributes)
        self.elements.append(
            Element(
                name,
                attributes,
                self._current,
                block,
                in_link,
                hidden,
                len(self.tokens),
            )
        )
        self._current = index
        self._n_open[name] += 1
        self._emit_tag(name)
        if name in _VOID_TAGS or (name == "svg" and raw_attributes.endswith("/")):
            self._pop()

    def _close(self, name: str) -> None:
        while self._n_open[name] and self.elements[self._current].name != name:
            self._emit_tag(self.elements[self._current].name)
            self._pop()
        self._emit_tag(name)
        if self._n_open[name]:
            self._pop()

    def _pop(self) -> None:
        element = self.elements[self._current]
        element.end, self._current = len(self.tokens), element.parent
        self._n_open[element.name] -= 1

    def _emit_tag(self, name: str) -> None:
        self._emit("" if name in INLINE_TAGS else " ", None)

    def _emit(self, text: str, n_words: int | None) -> None:
        if not self.elements[self._current].hidden:
            self.tokens.append(Token(text, n_words, self._current))


def _is_hidden(name: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden or is not rendered as text.

    `html` and `body` always count as visible, since pages only hide them until their scripts run.
    """
    if not attributes or name in ("html", "body"):
        return name in _NON_TEXT_TAGS
    return (
        name in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
