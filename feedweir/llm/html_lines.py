"""Parse an HTML page into text lines with tag counts, using the standard library's HTML parser.

A line is the text of one block element, so line breaks in the source do not affect the result.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements that contain text content, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption address details summary hgroup"
    " table caption thead tbody tfoot tr th td".split()
)

_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "html body main article section div center hr header footer nav aside menu dialog form"
    " fieldset legend".split()
)

# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose text is never rendered as part of the page's prose.
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio"
    " button select textarea".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags may be omitted.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu dialog form".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "navigation banner contentinfo complementary search dialog alert alertdialog"
    " nav navbar menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager"
    " header masthead footer copyright sidebar aside widget related recommended"
    " ad ads advert adverts advertisement advertising adsbygoogle promo sponsor sponsored"
    " cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login"
    " share sharing social comment comments commentlist reply replies discussion".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_HEADER_PATTERN = re.compile(
    r"(article|entry|post|story)[-_]*head", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python rejects very long integer strings. Eight digits already exceed the maximum code point.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{64})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element spanning lines ``first_line`` to ``last_line``.

    ``furniture`` and ``article`` are inherited from ancestors. ``furniture`` flags boilerplate such
    as menus and ads, and ``article`` is the outermost enclosing element marked up as an article.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    furniture: bool = False
    article: Element | None = None
    in_main: bool = False
    in_link: bool = False
    unseen: bool = False
    holds_headline: bool = False
    chars: int = 0
    first_line: int = 0
    last_line: int = 0


@dataclass
class Line:
    """The text fragments of one ``block``, and the number of ``tags`` since the previous line."""

    block: Element
    tags: int = 0
    pieces: list[tuple[str, Element]] = field(default_factory=list)

    def text(self, links: bool = True) -> str:
        """Return the non-boilerplate text, with whitespace collapsed and trimmed."""
        fragments = (
            t for t, e in self.pieces if not e.furniture and (links or not e.in_link)
        )
        return " ".join("".join(fragments).split())


def parse_page(html: str) -> tuple[str, list[Line]]:
    """Return the page title and visible text lines in document order. Tolerates malformed HTML."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    return " ".join("".join(parser.title).split()), parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.title: list[str] = []
        self.lines: list[Line] = []
        root = Element("body")
        self._elements = [root]
        self._open = [root]
        self._blocks = [root]
        self._open_tags: Counter[str] = Counter()
        self._line = Line(root)
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_line()
        if (
            tag in _BLOCK_TAGS
            and self._blocks[-1].tag == "p"
            and not self._open[-1].unseen
        ):
            self.handle_endtag("p")
        stack = self._blocks if tag in _BLOCK_TAGS else self._open
        while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(stack[-1].tag)
        self._line.tags += 1
        if tag == "br":
            self.handle_data(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        is_blank = data.isspace() or not data
        if element.tag == "title":
            self.title.append(data)
        elif not element.unseen and (self._line.pieces or not is_blank):
            self._line.pieces.append((data, element))
            self._after_break &= is_blank
            element.chars += 0 if is_blank or element.in_link else len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base implementation may raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._pop()
        self._end_line()
        root = self._open[0]
        root.last_line = len(self.lines) - 1
        for element in self._elements[1:]:
            element.furniture = _is_boilerplate(element, root.chars)

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            parent,
            furniture=tag in _BOILERPLATE_TAGS,
            article=parent.article,
            in_main=parent.in_main or "main" in (tag, attributes.get("role")),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unseen=parent.unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes),
            holds_headline=tag in ("h1", "main"),
            first_line=len(self.lines),
        )
        if not parent.article and (
            tag == "article" or attributes.get("itemprop") == "articleBody"
        ):
            element.article = element
        # Skip code blocks, where syntax highlighting uses classes such as "comment".
        if attributes and not (self._open_tags["pre"] or self._open_tags["code"]):
            element.classes = attributes.get("class") or ""
            names = f"{element.classes} {attributes.get('id', '')} {attributes.get('role', '')}"
            words = map(str.lower, _NAME_WORD_PATTERN.findall(names))
            element.furniture |= not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._blocks.append(element)

    def _pop(self) -> Element:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_line()
            self._blocks.pop()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.last_line = len(self.lines) - 1
        element.parent.chars += element.chars
        element.parent.holds_headline |= element.holds_headline
        return element

    def _end_line(self) -> None:
        if self._line.pieces and not self._open[-1].unseen:
            self._line.block = self._blocks[-1]
            self.lines.append(self._line)
            self._line = Line(self._blocks[-1])
        self._after_break = False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _is_boilerplate(element: Element, page_chars: int) -> bool:
    """Return whether an element is boilerplate, given its markup and its parent's resolved flag.

    Boilerplate hints are ignored for a wrapper containing the headline and much of the page's
    text, and for a headline inside an article header.
    """
    if element.tag == "h1" and element.article:
        return element.article.furniture
    if element.tag == "h1" and (
        element.in_main or _ARTICLE_HEADER_PATTERN.search(element.parent.classes)
    ):
        return False
    is_large = element.tag in ("article", "main") or 3 * element.chars > page_chars
    is_header = "header" in (
        element.tag,
        *_NAME_WORD_PATTERN.findall(element.classes.lower()),
    )
    if element.tag in ("html", "body") or (
        element.holds_headline and is_large and not is_header
    ):
        return element.parent.furniture
    return element.parent.furniture or element.furniture
