"""Strip HTML markup with a lenient, linear-time parser that segments all visible text into blocks.

No visible text is filtered out here. Each block is only annotated with its position in the document and the
metadata of its enclosing elements.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

# HTML tags, grouped by their role in text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set("select button svg template object video audio canvas".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre hr figure figcaption caption tr td th".split()
)
_BOILERPLATE_TAGS = set("nav aside footer form menu dialog".split())
_LAYOUT_TAGS = _BOILERPLATE_TAGS | set(
    "html body div section article main header table center address details".split()
)
_CLOSED_BY_SIBLING = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_ROOT_TAGS = ("", "html", "body")

# Words in a class, id or role that indicate boilerplate, and generic words that carry no signal.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_GENERIC_NAME_WORDS = set(
    """area article articles bar block body bottom box buttons container entry inline inner item left links list main
    outer page panel post posts primary reader right secondary section site slot stories text thread top unit user
    wrap wrapper""".split()
)
_PAGE_HEADER_WORD = "header"

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>?"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CLASS_STEM_PATTERN = re.compile("[A-Za-z_-]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Python rejects integer strings with thousands of digits, and any eight-digit value is already out of Unicode range.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element, numbered in document order. Its subtree spans ``number`` through ``last``."""

    name: str
    parent: Element | None = None
    number: int = 0
    last: int = 0
    class_stem: str = ""
    is_unread: bool = False
    is_article: bool = False
    # Whether it is explicit boilerplate ("cookie-notice") or ambiguous, only containing such a word ("related-work").
    is_furniture: bool = False
    is_doubtful: bool = False
    holds_title: bool = False
    holds_main: bool = False
    # Ancestors, including itself: the nearest layout, boilerplate and ambiguous elements, and the outermost article.
    container: Element | None = None
    furniture: Element | None = None
    doubtful: Element | None = None
    article: Element | None = None
    furniture_depth: int = 0
    in_landmark: bool = False
    in_prose: bool = False
    in_paragraph: bool = False
    in_title: bool = False
    # Hash of the tag names and classes of the enclosing layout elements.
    layout: int = 0

    @property
    def is_page(self) -> bool:
        return self.name in _ROOT_TAGS

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


@dataclass(eq=False, slots=True)
class Block:
    """Text between two block tags, with its link text length (``linked``) and the outermost element contributing."""

    element: Element | None = None
    parts: list[str] = field(default_factory=list)
    text: str = ""
    linked: int = 0
    # Number of layout tags since the previous block.
    gap: int = 0


class Page:
    """A parsed HTML page, with its non-empty text ``blocks`` and all of its ``elements``."""

    def __init__(self, source: str):
        self.blocks = [Block()]
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._after_break = False
        position = 0
        for match in _MARKUP_PATTERN.finditer(source):
            self._text(source[position : match.start()])
            position = match.end()
            if match["name"] and match["end"]:
                self._close(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        self._text(source[position:])
        self._close_up_to(self.elements[0])
        self._settle_elements()
        for block in self.blocks:
            block.text = " ".join("".join(block.parts).split())
        self.blocks = [block for block in self.blocks if block.text]

    def _text(self, raw_text: str) -> None:
        if not raw_text or self._current.is_unread:
            return
        block = self.blocks[-1]
        if raw_text.isspace():
            block.parts += [" "] if block.parts else []
            return
        block.parts.append(
            html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        block.linked += len(block.parts[-1]) if self._open["a"] else 0
        if not block.element or self._current.number < block.element.number:
            block.element = self._current
        self._after_break = False

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._text(" ")
            if self._after_break:
                self._end_block("p")
            self._after_break = True
            return
        is_block = name in _PROSE_TAGS or name in _LAYOUT_TAGS
        if is_block:
            if self._open["p"]:
                self._close("p")
            if self._current.name in _CLOSED_BY_SIBLING.get(name, ()):
                self._close(self._current.name)
            self._end_block(name)
        if name not in _VOID_TAGS and (is_block or not attributes.endswith("/")):
            self._current = _annotate_element(
                Element(name, self._current, len(self.elements)), attributes
            )
            self.elements.append(self._current)
            self._open[name] += 1

    def _close(self, name: str) -> None:
        if name in _PROSE_TAGS or name in _LAYOUT_TAGS:
            self._end_block(name)
        if self._open[name]:
            element = self._current
            while element.name != name:
                element = element.parent
            self._close_up_to(element)
            self._open[name] -= 1
            self._current = element.parent

    def _close_up_to(self, element: Element) -> None:
        """Close open descendants. Unclosed layout elements absorb later content, so clear their boilerplate flag."""
        while self._current is not element:
            self._current.is_furniture &= self._current.name not in _LAYOUT_TAGS
            self._open[self._current.name] -= 1
            self._current = self._current.parent

    def _end_block(self, name: str) -> None:
        if self._current.is_unread:
            return
        if self.blocks[-1].parts:
            self.blocks.append(Block())
        self.blocks[-1].gap += name in _LAYOUT_TAGS

    def _settle_elements(self) -> None:
        """Propagate subtree flags up, then ancestor context down. Wrappers of the main content are not boilerplate."""
        root, *descendants = self.elements
        for element in reversed(descendants):
            parent, element.last = element.parent, max(element.last, element.number)
            parent.last = max(parent.last, element.last)
            parent.holds_title |= element.holds_title
            parent.holds_main |= element.holds_main
        root.container = root
        for element in descendants:
            parent = element.parent
            is_layout = element.name in _LAYOUT_TAGS
            is_wrapper = (
                element.holds_main
                or element.holds_title
                and (element.is_doubtful or element.name == "form")
            )
            element.furniture = (
                element if element.is_furniture and not is_wrapper else parent.furniture
            )
            element.furniture_depth = parent.furniture_depth + (
                element.furniture is element
            )
            element.doubtful = (
                element if element.is_doubtful and not is_wrapper else parent.doubtful
            )
            element.container, element.layout = parent.container, parent.layout
            if is_layout:
                element.container = element
                element.layout = zlib.crc32(
                    f"{element.name} {element.class_stem}".encode(), parent.layout
                )


def _annotate_element(element: Element, attributes: str) -> Element:
    """Annotate a new element in place from its tag, attributes and parent, and return it."""
    name, parent = element.name, element.parent
    attrs = (
        {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and _HIDDEN_STYLE_PATTERN.search(attrs["style"]) is not None
    )
    element.is_unread = (
        parent.is_unread or name in _IGNORED_TAGS or is_hidden and not element.is_page
    )
    element.is_article = name == "article" or attrs.get("itemprop") == "articleBody"
    element.holds_main = name == "main" or attrs.get("role") == "main"
    element.holds_title = name == "h1"
    element.article = parent.article or (element if element.is_article else None)
    element.in_landmark = parent.in_landmark or element.is_article or element.holds_main
    element.in_prose = parent.in_prose or name in _PROSE_TAGS
    element.in_paragraph = parent.in_paragraph or name == "p" or name in _HEADING_TAGS
    element.in_title = parent.in_title or name == "h1"

    # Treat a nested article as a comment, and a top-level header as the page header.
    is_comment = name == "article" and parent.article is not None
    element.is_furniture = (
        name in _BOILERPLATE_TAGS or is_comment or name == "header" and parent.is_page
    )
    if attrs and not element.is_page and name not in _HEADING_TAGS:
        element.class_stem = _CLASS_STEM_PATTERN.match(attrs.get("class", ""))[0]
        for identifier in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(identifier)}
            matched_words = words & _BOILERPLATE_WORDS
            if not parent.in_landmark and not words & {"article", "entry", "post"}:
                matched_words |= words & {_PAGE_HEADER_WORD}
            element.is_furniture |= (
                bool(matched_words) and words - matched_words <= _GENERIC_NAME_WORDS
            )
            element.is_doubtful |= bool(matched_words)
        element.is_doubtful &= not element.is_furniture
    return element
