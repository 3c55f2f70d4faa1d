"""A lenient HTML parser that keeps only what content extraction needs: block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML element categories: inline, void (no end tag) and opaque (content is never rendered).
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPAQUE_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript script select style svg template textarea title "
    "video".split()
)
NESTABLE_OPAQUE_TAGS = frozenset(["svg", "template"])
# Standard block elements, line breaks and form controls. Any other element may appear inline.
BLOCK_BOUNDARY_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote br button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form head header hgroup hr input label legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)

# Open elements that each start tag implicitly closes. Any other block element closes <p> and <head>.
_ALWAYS_AUTO_CLOSED = frozenset(["p", "head"])
_AUTO_CLOSED_BY = {
    "li": _ALWAYS_AUTO_CLOSED | {"li"},
    "tr": _ALWAYS_AUTO_CLOSED | {"td", "th", "tr"},
    **dict.fromkeys(["td", "th"], _ALWAYS_AUTO_CLOSED | {"td", "th"}),
    **dict.fromkeys(["dd", "dt"], _ALWAYS_AUTO_CLOSED | {"dd", "dt"}),
    **dict.fromkeys([*HEADING_TAGS, "p"], _ALWAYS_AUTO_CLOSED | HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<!--(?:-?> | .*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|none", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OPAQUE_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])([^>]*+)>?", re.IGNORECASE)
    for tag in OPAQUE_TAGS
}
# Eight digits already exceed the maximum code point, and Python rejects integers with thousands of digits.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True)
class Node:
    """A DOM element with its class, id and role ``names``, or a ``text`` block with ``linked`` characters in links.

    A text block fully wrapped in a single inline element inherits that element's names.
    """

    parent: int
    tag: str
    names: str = ""
    text: str = ""
    linked: int = 0


@dataclass
class Page:
    """A parsed page. ``nodes`` are in document order, so the root is first and parents precede their children."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "body")])
    title: str = ""


def parse(html: str) -> Page:
    """Parse any string into a page, dropping elements without visible text and ignoring unmatched end tags."""
    builder, pos = _PageBuilder(), 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in OPAQUE_TAGS:
            builder.start(tag, attributes)
        else:
            content_end, pos = _find_end_tag(
                html, pos, tag, self_closed=attributes.endswith("/")
            )
            if tag == "title":
                builder.page.title = " ".join(
                    _decode_entities(html[match.end() : content_end]).split()
                )
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.page


def _find_end_tag(html: str, pos: int, tag: str, self_closed: bool) -> tuple[int, int]:
    """Return the span of the end tag for the opaque element whose content starts at ``pos``.

    A self-closing element is treated as empty unless the next tag with the same name is an end tag.
    """
    depth = 1
    for match in _OPAQUE_TAG_PATTERNS[tag].finditer(html, pos):
        closing, attributes = match.groups()
        if closing:
            depth -= 1
        elif self_closed:
            break
        elif tag in NESTABLE_OPAQUE_TAGS and not attributes.endswith("/"):
            depth += 1
        if not depth:
            return match.span()
    return (pos, pos) if self_closed else (len(html), len(html))


def _decode_entities(raw: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", raw)) if "&" in raw else raw


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack. Its ``node`` is created lazily, once text is found inside it."""

    tag: str
    names: str
    hidden: bool
    node: int | None = None
    inline: bool = False


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self.stack = [_OpenElement("", "", False, 0)]
        self.open_tags = Counter()
        self.parts = []
        self.linked = 0
        self.link_depth = 0
        self.covering_tag, self.block_names = "", ""

    def add_text(self, raw: str) -> None:
        if not self.stack[-1].hidden and (self.parts or raw.strip()):
            if self.block_names and not self.covering_tag and raw.strip():
                self.block_names = ""
            self.parts.append(_decode_entities(raw))
            self.linked += len(self.parts[-1].strip()) if self.link_depth else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):
            self.end("head")
            return
        inline = (
            tag in INLINE_TAGS
            or tag not in BLOCK_BOUNDARY_TAGS
            and self._is_within_line()
        )
        if inline:
            if tag == "a":
                self.link_depth = len(self.stack) if "href" in attributes.lower() else 0
            if not _RELEVANT_ATTRIBUTE.search(attributes):
                return
        elif not self.stack[-1].inline:
            self.end_block()
            while tag not in VOID and self.stack[-1].tag in _AUTO_CLOSED_BY.get(
                tag, _ALWAYS_AUTO_CLOSED
            ):
                self._pop()
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        hidden = (
            "hidden" in values
            or "style" in values
            and bool(_HIDDEN_STYLE.search(values["style"]))
        )
        names = " ".join(
            values[name]
            for name in ("class", "id", "role", "itemprop")
            if name in values
        )
        if tag in VOID:
            return
        if hidden or not inline:
            self.stack.append(
                _OpenElement(tag, names, hidden or self.stack[-1].hidden, inline=inline)
            )
            self.open_tags[tag] += 1
        elif not self.parts and not self.covering_tag:
            self.covering_tag, self.block_names = tag, names

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if tag == self.covering_tag:
            self.covering_tag = ""
        is_open = self.open_tags.get(tag)
        inline = (
            tag in INLINE_TAGS or self.stack[-1].tag == tag and self.stack[-1].inline
        )
        if tag == "p" or is_open and not inline:
            self.end_block()
        while is_open and self._pop() != tag:
            pass

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            parent = self._open_node()
            self.page.nodes.append(
                Node(
                    parent,
                    TEXT_TAG,
                    self.block_names,
                    text,
                    min(self.linked, len(text)),
                )
            )
        self.parts, self.linked, self.covering_tag, self.block_names = [], 0, "", ""

    def _is_within_line(self) -> bool:
        return (
            bool(self.parts)
            or self.stack[-1].tag == "p"
            or self.stack[-1].tag in HEADING_TAGS
        )

    def _open_node(self) -> int:
        depth = len(self.stack) - 1
        while self.stack[depth].node is None:
            depth -= 1
        for parent, child in zip(
            self.stack[depth:], self.stack[depth + 1 :], strict=False
        ):
            child.node = len(self.page.nodes)
            self.page.nodes.append(Node(parent.node, child.tag, child.names))
        return self.stack[-1].node

    def _pop(self) -> str:
        tag = self.stack.pop().tag
        self.open_tags[tag] -= 1
        if self.link_depth > len(self.stack):
            self.link_depth = 0
        return tag
