"""Lenient parsing of possibly malformed HTML into well-nested block elements and text nodes.

Inline markup is flattened into the surrounding text because it varies between pages and carries no
information about the site's template. Comments, scripts and styles are discarded.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements: layout containers and tags that structure prose.
CONTAINERS = frozenset("#page article center div main section td".split())
_PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)

# Tags, and keywords in a class, id or role, that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Open elements implicitly closed by each start tag. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements nested deeper than this are flattened, preserving their text.
_MAX_DEPTH = 100

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>])(?:[^<]++|<(?!/\1[\s>]))*+[^>]*+>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile(r"<title[^<>]*>([^<]*)", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Label(NamedTuple):
    """A normalised start tag, used to match elements across a site's pages."""

    tag: str
    name: str = ""
    is_furniture: bool = False


class Node:
    """An element with ``children``, or a ``text`` node with ``linked`` characters of anchor text."""

    __slots__ = ("label", "parent", "children", "text", "linked")

    def __init__(
        self,
        label: Label,
        parent: "Node | None" = None,
        text: str = "",
        link_chars: int = 0,
    ):
        self.label = label
        self.parent = parent
        self.text = text
        self.linked = link_chars
        self.children: list[Node] = []
        if parent:
            parent.children.append(self)

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += node.children[::-1]

    def lineage(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, ending at the root."""
        node = self
        while node:
            yield node
            node = node.parent


_TEXT_LABEL = Label(TEXT)


class Page(Node):
    """The root node of a parsed page, holding its ``title``."""

    def __init__(self, title: str):
        super().__init__(Label("#page"))
        self.title = title


def parse(html: str) -> Page:
    """Parse HTML into a tree, inferring missing end tags and ignoring unmatched ones."""
    title = (
        " ".join(_decode_entities(match[1]).split())
        if (match := _TITLE.search(html))
        else ""
    )
    builder = _TreeBuilder(title)
    parts = iter(_TOKEN.split(html))
    builder.add_text(next(parts))
    for _, is_end_tag, tag, attributes, text in zip(parts, parts, parts, parts, parts):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.finish_text()
    return builder.root


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))


class _TreeBuilder:
    """Incremental tree builder with a stack of open elements and a text buffer."""

    def __init__(self, title: str):
        self.root = Page(title)
        self._open = [("#page", self.root)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = _decode_entities(text)
        self._pieces.append(text)
        if self._link_depth:
            self._linked += len(text.strip())

    def finish_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                Node(_TEXT_LABEL, self._open[-1][1], text, min(self._linked, len(text)))
            self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self._pieces.append(" ")
            return
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        label = _label(tag, attributes)
        is_block = tag in _PROSE_TAGS or tag in CONTAINERS or tag == "form"
        # Track inline elements nested in an open element with the same tag, so end tags match up.
        if not (is_block or label.is_furniture or self._open_tags.get(tag)):
            return
        self.finish_text()
        while is_block and (
            (open_tag := self._open[-1][0]) == "p"
            or open_tag in HEADINGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close()
        if not attributes.endswith("/"):
            parent = self._open[-1][1]
            starts_boilerplate = label.is_furniture and not parent.label.is_furniture
            too_deep = len(self._open) > _MAX_DEPTH and not starts_boilerplate
            self._open.append((tag, parent if too_deep else Node(label, parent)))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags.get(tag):
            self.finish_text()
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self.finish_text()

    def _close(self) -> str:
        if self._link_depth >= len(self._open):
            self._link_depth = 0
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


@lru_cache(4096)
def _label(tag: str, attributes: str) -> Label:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    # Skip names like "has-sidebar" or "tag-social": they describe the page or post, not the element.
    element_names = (
        n
        for n in names
        if not n.startswith(("has-", "no-", "with-", "tag-", "category-"))
    )
    words = {
        word.lower() for name in element_names for word in _NAME_PART.findall(name)
    }
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or tag == "form"
        or (tag not in HEADINGS and not words.isdisjoint(_BOILERPLATE_WORDS))
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    return Label(tag, re.sub(r"\d+", "", names[0]) if names else "", is_boilerplate)
