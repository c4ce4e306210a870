"""Single-pass parser for the block structure of an HTML page, with browser-like tolerance of malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

TEXT_NODE_TAG = "#text"

# Tag names grouped by their role in HTML.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """A block element or a run of `text` between block boundaries.

    `names` holds the class, id, role and itemprop values. A text run entirely inside an inline element inherits them.
    """

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    n_link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: int
    is_link: bool
    is_hidden: bool
    inline_names: str


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root whose parent is -1.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments, controls and hidden
    elements produce no text. A single `<br>` becomes a space, and two in a row end the text run.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "br":
            builder.break_line()
        elif is_closing:
            builder.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_ENDS[tag].search(html, position).end()
            )
        elif tag == "hr":
            builder.end_run()
        elif tag and tag not in _CONTENTLESS_TAGS:
            builder.open(tag, attributes)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(-1, 0, "body")]
        self._open = [_OpenElement("body", 0, False, False, "")]
        self._n_open = Counter()
        self._run = []
        self._run_names = set()
        self._n_link_chars = 0
        self._follows_break = False

    def open(self, tag: str, attributes: str) -> None:
        names, is_hidden = _read_attributes(attributes) if attributes else ("", False)
        if tag in _BLOCK_TAGS:
            while (
                parent_tag := self.nodes[self._open[-1].block].tag
            ) == "p" or parent_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(parent_tag)
            self.end_run()
        elif (tag in _FORMATTING_TAGS and not is_hidden) or (
            tag != "a" and attributes.endswith("/")
        ):
            return
        _, block, in_link, in_hidden, inline_names = self._open[-1]
        if tag in _BLOCK_TAGS:
            self.nodes.append(Node(block, self.nodes[block].depth + 1, tag, names))
            block = len(self.nodes) - 1
            names = ""
            inline_names = ""
        is_hidden = is_hidden or in_hidden or tag in _NON_TEXT_TAGS
        self._open.append(
            _OpenElement(
                tag, block, in_link or tag == "a", is_hidden, names or inline_names
            )
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_run()
        n_open = self._n_open[tag]
        while 0 < n_open == self._n_open[tag]:
            self._n_open[self._open.pop().tag] -= 1

    def add_text(self, raw_text: str) -> None:
        if not self._open[-1].is_hidden:
            text = (
                unescape(_OVERLONG_REFERENCE.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._run.append(text)
            if visible_text := text.strip():
                self._run_names.add(self._open[-1].inline_names)
                self._n_link_chars += len(visible_text) if self._open[-1].is_link else 0
                self._follows_break = False

    def break_line(self) -> None:
        if self._follows_break:
            self.end_run()
        self._run.append(" ")
        self._follows_break = True

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                block = self._open[-1].block
                names = self._run_names.pop() if len(self._run_names) == 1 else ""
                n_link_chars = min(self._n_link_chars, len(text))
                self.nodes.append(
                    Node(
                        block,
                        self.nodes[block].depth + 1,
                        TEXT_NODE_TAG,
                        names,
                        text,
                        n_link_chars,
                    )
                )
            self._run, self._run_names, self._n_link_chars = [], set(), 0


def _read_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's space-separated naming attribute values and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values[name] for name in _NAMING_ATTRIBUTES if name in values)
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
