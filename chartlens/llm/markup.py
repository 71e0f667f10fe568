"""Lenient HTML parsing into an outline of block-level elements and their visible text.

No boilerplate is filtered here. All text a browser displays is kept, including menus and adverts.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

TOKEN_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![a-z]))[^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate to eight digits, already outside Unicode, as int() rejects thousands of digits.
DECIMAL_ESCAPE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags, grouped by how they affect text extraction.
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set(
    "article aside body center dialog div footer form html main nav".split()
)
LIST_TAGS = set("dl menu ol ul".split())
FLOW_TAGS = set(
    """address blockquote caption dd details dt fieldset figcaption figure header hgroup hr li p pre
    section summary table tbody td tfoot th thead tr""".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

BLOCK_TAGS = HEADING_TAGS | CONTAINER_TAGS | LIST_TAGS | FLOW_TAGS
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element, with counts aggregated over its subtree."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    # Number of children containing text, by tag. Direct text blocks count under the empty tag.
    children: dict[str, int] = field(default_factory=dict)
    plain_chars: int = 0
    blocks: int = 0
    list_items: int = 0
    paragraphs: int = 0
    # If this container wraps a single element, possibly via nested containers, that element's tag.
    wraps: str = ""


@dataclass(slots=True, eq=False)
class Block:
    """A run of text between block-level tags; ``plain_chars`` counts characters outside links."""

    text: str
    plain_chars: int
    element: Element
    # Attributes of the inline element that wraps the entire text, if any.
    attributes: dict[str, str]


# A page in document order. Each element appears twice: where it opens and where it closes.
Outline = list[Element | Block]


class _OpenTag(NamedTuple):
    """An open tag and the state that its content inherits."""

    tag: str
    element: Element
    inline: dict[str, str]
    in_link: bool = False
    shown: bool = True


def _tokenize(page: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield ``(text, next tag, raw attributes)`` tuples. Attributes are None for an end tag."""
    position = 0
    while match := TOKEN_PATTERN.search(page, position):
        text = page[position : match.start()]
        tag = (match[2] or "").lower()
        position = match.end()
        if tag in RAW_TEXT_END_PATTERNS and not match[1]:
            if not match[3].endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
            tag = ""
        yield text, tag, None if match[1] else match[3]
    yield page[position:], "", None


def _is_visible(tag: str, attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return not (hidden or tag in NON_TEXT_TAGS) or tag in ("html", "body", "main")


class _OutlineParser:
    def __init__(self):
        root = Element("", {}, None)
        self.outline: Outline = [root]
        self.stack = [_OpenTag("", root, {})]
        self.open_tags = Counter()
        self.pieces: list[tuple[_OpenTag, str]] = []

    def text(self, text: str) -> None:
        if self.stack[-1].shown:
            unescaped = (
                html.unescape(DECIMAL_ESCAPE_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.pieces.append((self.stack[-1], unescaped))

    def _end_block(self) -> None:
        pieces, self.pieces = self.pieces, []
        if pieces and (text := " ".join("".join(text for _, text in pieces).split())):
            link_chars = sum(
                len(" ".join(text.split()))
                for open_tag, text in pieces
                if open_tag.in_link
            )
            first, *others = (
                open_tag for open_tag, text in pieces if not text.isspace()
            )
            inline_attributes = (
                first.inline
                if all(open_tag.inline is first.inline for open_tag in others)
                else {}
            )
            block = Block(
                text, len(text) - link_chars, first.element, inline_attributes
            )
            self.outline.append(block)
            self._add_to(block.element, "", block.plain_chars, 1)

    @staticmethod
    def _add_to(element: Element, tag: str, plain_chars: int, blocks: int) -> None:
        element.children[tag] = element.children.get(tag, 0) + 1
        element.plain_chars += plain_chars
        element.blocks += blocks
        element.wraps = ""

    def _close(self) -> None:
        tag, element, *_ = self.stack.pop()
        self.open_tags[tag] -= 1
        if tag in BLOCK_TAGS:
            self._end_block()
            if not element.blocks:
                self.outline.pop()
                return
            self.outline.append(element)
            self._add_to(element.parent, tag, element.plain_chars, element.blocks)
            if element.parent.blocks == element.blocks:
                element.parent.wraps = element.wraps if tag in CONTAINER_TAGS else tag
            element.parent.list_items += element.list_items + (
                tag in ("li", "dd", "dt")
            )
            element.parent.paragraphs += element.paragraphs + (tag == "p")

    def end(self, tag: str) -> None:
        if tag == "p":
            self._end_block()
        target_depth = max(self.open_tags[tag] - 1, 0)
        while self.open_tags[tag] > target_depth:
            self._close()

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (block_tag := self.stack[-1].element.tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.end(block_tag)
        elif tag == "br":
            self.text(" ")
        if tag in VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/")):
            return
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        _, element, inline, in_link, visible = self.stack[-1]
        if tag in BLOCK_TAGS:
            element = Element(tag, attributes, element)
            self.outline.append(element)
        inline = {} if tag in BLOCK_TAGS else inline or attributes
        in_link = in_link or (tag == "a" and "href" in attributes) or tag == "label"
        visible = visible and _is_visible(tag, attributes)
        self.stack.append(_OpenTag(tag, element, inline, in_link, visible))
        self.open_tags[tag] += 1

    def finish(self) -> Outline:
        while len(self.stack) > 1:
            self._close()
        self._end_block()
        return [*self.outline, self.outline[0]]


def parse_outline(page: str) -> Outline:
    """Parse a page into its non-empty text blocks and their enclosing elements.

    Character references are decoded and whitespace is normalised. Scripts, hidden elements,
    controls and embedded objects are skipped. Missing and unmatched end tags are tolerated, and
    parsing time is linear in the page size.
    """
    parser = _OutlineParser()
    for text, tag, attributes in _tokenize(page):
        if text:
            parser.text(text)
        if tag and attributes is None:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
    return parser.finish()
