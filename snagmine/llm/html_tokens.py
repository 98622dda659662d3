"""Parse a web page into the sequence of tags and text blocks that a browser would render.

Boilerplate is not filtered here. Only non-text content is dropped: scripts, media, controls and hidden elements.
"""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
NON_TEXT_TAGS = frozenset(
    "template svg object canvas audio video button select datalist".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
TEXT_BLOCK_TAGS = frozenset(
    [
        *HEADING_TAGS,
        *"p li dd dt td th pre blockquote caption figcaption address summary".split(),
    ]
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "html body main article section div center header footer nav aside dialog menu details figure hgroup ul ol dl "
    "table thead tbody tfoot tr hr form fieldset legend".split()
)
SECTION_TAGS = ("article", "section", "main")
ROOT_TAGS = ("html", "body")
IMPLICITLY_CLOSED_TAGS = frozenset("li dd dt td th tr".split())

MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>])(?![^<>]*/>).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Truncate long references: int() rejects thousands of digits, and eight already exceed the maximum Unicode code point.
LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

OPENING, CLOSING = "opening", "closing"


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the range ``[first, end)`` of blocks it fully contains."""

    name: str
    parent: "Element | None"
    attributes: dict[str, str] = field(default_factory=dict)
    is_hidden: bool = False
    is_link: bool = False
    first: int = 0
    end: int = 0
    block: "Element" = field(init=False)

    def __post_init__(self):
        self.block = self if self.name in BLOCK_TAGS else self.parent.block

    def extend(self, first: int, end: int) -> None:
        self.first, self.end = min(self.first, first) if self.end else first, max(
            self.end, end
        )


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags. `holder` is the element that contains the whole run."""

    text: str
    holder: Element
    n_words: int
    link_share: float
    tags_before: list[tuple[Element, str]]


class Page:
    """A page's text blocks in document order and the elements containing them. Tolerates malformed HTML, as browsers do."""

    def __init__(self, source: str):
        elements, events = _parse(source)
        self.blocks = _build_blocks(events)
        for index, block in enumerate(self.blocks):
            block.holder.extend(index, index + 1)
        for element in reversed(elements[1:]):
            if element.end:
                element.parent.extend(element.first, element.end)
        self.elements = [element for element in elements if element.end]


def _tokenize_html(source: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each tag's closing slash, name, attributes and trailing text. Comments and scripts have an empty name."""
    tag, end = ("", "", ""), 0
    for match in MARKUP.finditer(source):
        yield *tag, source[end : match.start()]
        _, slash, name, attributes = match.groups("")
        tag = (slash, name.lower(), attributes)
        end = match.end()
    yield *tag, source[end:]


def _parse(source: str) -> tuple[list[Element], list[tuple[Element, str | None, str]]]:
    """Return all elements, parents first, and ``(element, tag, text)`` events. ``tag`` is None for text events."""
    current = Element("html", None)
    elements, events, open_by_name = [current], [], {}

    def close_element(element: Element) -> None:
        nonlocal current
        while current is not element.parent:
            events.append((open_by_name[current.name].pop(), CLOSING, ""))
            current = current.parent

    for slash, name, attributes, text in _tokenize_html(source):
        same_name_stack = open_by_name.setdefault(name, [])
        if (
            slash
            and same_name_stack
            and (name in BLOCK_TAGS or same_name_stack[-1].block is current.block)
        ):
            close_element(same_name_stack[-1])
        elif name == "br":
            text = f" {text}"
        elif name and not slash:
            if name in BLOCK_TAGS and (
                current.block.name == "p"
                or current.block.name == name in IMPLICITLY_CLOSED_TAGS
            ):
                close_element(current.block)
            elements.append(_create_element(name, current, attributes))
            events.append((elements[-1], OPENING, ""))
            if name not in VOID_TAGS and not (attributes.endswith("/") and name != "a"):
                current = elements[-1]
                same_name_stack.append(current)
        if text:
            events.append((current, None, text))
    return elements, [*events, (elements[0], CLOSING, "")]


def _create_element(name: str, parent: Element, attributes: str) -> Element:
    is_hidden = parent.is_hidden or name in NON_TEXT_TAGS
    element = Element(
        name, parent, is_hidden=is_hidden, is_link=parent.is_link or name == "a"
    )
    if attributes and name not in ROOT_TAGS:
        element.attributes = {
            key.lower(): value.strip("\"'")
            for key, value in ATTRIBUTE.findall(attributes)
        }
        element.is_hidden |= _is_hidden(element.attributes)
    return element


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _build_blocks(events: list[tuple[Element, str | None, str]]) -> list[Block]:
    blocks = []
    tags = []
    texts = []
    container = None
    link_chars = 0
    for element, tag, text in events:
        if element.is_hidden:
            continue
        if not tag:
            texts.append(
                html.unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if not texts[-1].isspace():
                container = element if container in (None, element) else element.block
                link_chars += len(texts[-1].strip()) if element.is_link else 0
        elif element.name in BLOCK_TAGS:
            if words := "".join(texts).split():
                block_text = " ".join(words)
                blocks.append(
                    Block(
                        block_text,
                        container,
                        len(words),
                        min(link_chars / len(block_text), 1),
                        tags,
                    )
                )
                tags = []
            tags.append((element, tag))
            texts, container, link_chars = [], None, 0
    return blocks
