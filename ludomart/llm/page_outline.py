"""Parse an HTML page into template nodes and the text blocks they contain."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from ludomart.llm.markup import (
    BLOCK_TAGS,
    normalize_block_text,
    parse_attributes,
    tokenize_html,
)


class NodeRole(Enum):
    """The role of a node, inferred from its tag and attributes."""

    PLAIN = auto()
    CONTENT = auto()
    ARTICLE = auto()
    MAIN = auto()
    HEADER = auto()
    SUSPECT = auto()
    FURNITURE = auto()


SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# Without a class or id, these tags are treated as body text of the enclosing node. The exception is
# a subheading at the start of a container, since a constant caption identifies it as boilerplate.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre tbody tfoot thead".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
    "p": BLOCK_TAGS - {"br"},
}

# Tags, ARIA roles and class/id keywords used to classify page sections.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond".split()
)
_BOILERPLATE_HINT_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline consent cookie "
    "cookies copyright foot footer login menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related search share sharing side sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split()
)
_HEADER_WORDS = frozenset("header masthead topbar".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_STATE_CLASS_RE = re.compile(r"(?<!\S)(?:has|no|with|without|is|tag|category)-\S+")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SERIAL_NUMBER_RE = re.compile(r"[0-9]{3,}|(?<=[-_])[0-9]+")
_MAX_ORDINAL = 12


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a non-negative 63-bit hash that is deterministic across processes."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(eq=False, slots=True)
class Node:
    """An HTML element. `key` hashes its path, so it is stable across pages sharing a template."""

    key: int
    parent: "Node | None" = None
    tag: str = ""
    label: str = ""
    role: NodeRole = NodeRole.PLAIN
    in_content: bool = False
    style: list[str] = field(default_factory=list)


class TextBlock(NamedTuple):
    """A line of text with its enclosing `tag` and approximate link text length (`link_chars`)."""

    node: Node
    text: str
    link_chars: int
    tag: str

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1"


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, NodeRole]:
    """Return an element's label (with serial numbers stripped) and its role."""
    attrs = parse_attributes(attributes)
    names = _STATE_CLASS_RE.sub("", f"{attrs.get('class', '')} {attrs.get('id', '')}")
    label = ".".join([tag, *_SERIAL_NUMBER_RE.sub("", names).split()])
    # Heading and section ids are usually generated from their text, so they are unreliable hints.
    hints = (
        attrs.get("class", "") if tag in _TEXT_TAGS or tag not in BLOCK_TAGS else names
    )
    words = {word.lower() for word in _NAME_WORD_RE.findall(hints)}
    aria_role = attrs.get("role")
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or words & _COMMENT_WORDS
    ):
        return label, NodeRole.FURNITURE
    if "main" in (tag, aria_role):
        return label, NodeRole.MAIN
    if tag == "form" or words & _BOILERPLATE_HINT_WORDS:
        return label, NodeRole.SUSPECT
    if "article" in (tag, aria_role):
        return label, NodeRole.ARTICLE
    if words & _CONTENT_WORDS:
        return label, NodeRole.CONTENT
    return label, (
        NodeRole.HEADER if tag == "header" or words & _HEADER_WORDS else NodeRole.PLAIN
    )


class PageOutline:
    """A parsed page: its `nodes` (parents before children) and text `blocks` in document order."""

    def __init__(self, html: str, root_key: int):
        self.nodes, self.blocks = [Node(root_key)], []
        self._stack = [("", self.nodes[0])]
        self._open, self._siblings = Counter(), Counter()
        self._parts, self._link_chars = [], 0
        self._link_depth = 0
        for name, attributes, text in tokenize_html(html):
            if name in ("a", "/a"):
                opens_link = name == "a" and "href" in attributes.lower()
                self._link_depth = len(self._stack) if opens_link else 0
            if name[:1] == "/":
                self._end(name[1:])
            elif name[:1] not in "#" and name not in ("html", "head", "body"):
                self._start(name, attributes)
            if text:
                self._parts.append(text)
                self._link_chars += len(text) if self._link_depth else 0
        self._flush()

    def _flush(self) -> None:
        if self._parts:
            if text := normalize_block_text(self._parts):
                tag, node = self._stack[-1]
                self.blocks.append(
                    TextBlock(node, text, min(self._link_chars, len(text)), tag)
                )
            self._parts, self._link_chars = [], 0

    def _pop(self) -> str:
        tag, _ = self._stack.pop()
        self._open[tag] -= 1
        # An unclosed link ends when its enclosing element closes.
        if len(self._stack) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or self._open[tag]:
            self._flush()
        while self._open[tag] and self._pop() != tag:
            pass

    def _start(self, tag: str, attributes: str) -> None:
        label, role = _classify_element(tag, attributes)
        if tag not in BLOCK_TAGS and not self._open[tag]:
            if tag in _VOID_TAGS or role not in (NodeRole.SUSPECT, NodeRole.FURNITURE):
                return
        self._flush()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1][0], ()):
            self._pop()
        node = parent = self._stack[-1][1]
        parent.style.append(label)
        if tag in _VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            return
        is_caption = tag in SUBHEADINGS and len(parent.style) == 1
        if label not in _TEXT_TAGS or role is not NodeRole.PLAIN or is_caption:
            self._siblings[parent, label] += tag not in _TEXT_TAGS
            path = f"{label}[{min(self._siblings[parent, label], _MAX_ORDINAL)}]"
            in_content = parent.in_content or role in (
                NodeRole.CONTENT,
                NodeRole.ARTICLE,
                NodeRole.MAIN,
            )
            node = Node(
                stable_hash(path, parent.key), parent, tag, label, role, in_content
            )
            self.nodes.append(node)
        self._stack.append((tag, node))
        self._open[tag] += 1
