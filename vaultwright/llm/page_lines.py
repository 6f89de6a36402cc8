"""Convert HTML to plain text lines, one per text block.

Pages are often served as a single line, so text is split on block elements instead of source newlines.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tag categories for text extraction: non-text content, boilerplate, containers that group
# blocks, block elements, and void elements (no end tag).
_NON_TEXT_TAGS = frozenset("template noscript svg iframe object select button".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "body main article section div td center".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd pre blockquote address figure figcaption "
    "table caption tr th details summary fieldset legend".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Boilerplate ARIA roles, and class or id keywords that indicate boilerplate or an article.
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead topbar footer "
    "copyright sidebar aside widget related recommended share sharing social notice cookie cookies "
    "consent gdpr banner popup modal newsletter subscribe signup login ad ads advert adverts "
    "advertisement advertising sponsor sponsored promo comment comments reply replies".split()
)
_ARTICLE_WORDS = frozenset("article post entry story".split())
# Names such as "has-sidebar" or "tag-social" are modifiers and do not identify the element's role.
_MODIFIER_WORDS = frozenset("has with without no tag category".split())

# Matches a comment, raw text element, tag or declaration. Each may be truncated by the end of the
# input, which avoids late match failures and keeps the running time linear.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element.

    ``look`` is the tag name plus its classes. ``box`` is the nearest container and ``article`` is the
    outermost enclosing article element; either may be the element itself. ``lines`` counts the lines
    that have this element as their container.
    """

    tag: str
    look: str = ""
    parent: Element | None = None
    box: Element | None = None
    article: Element | None = None
    in_main: bool = False
    is_unseen: bool = False
    is_furniture: bool = False
    holds_title: bool = False
    paragraph_length: int = 0
    lines: int = 0


class Line(NamedTuple):
    """The text of one block. ``linked`` is the length of its link text, and ``gap`` counts the container
    boundaries and boilerplate blocks since the previous line."""

    text: str
    linked: int
    gap: int
    box: Element
    is_title: bool


class _TextRun(NamedTuple):
    text: str
    element: Element
    is_link: bool
    is_title: bool


def extract_page_lines(html: str) -> list[Line]:
    """Return the page's lines with boilerplate removed. Accepts any text, including malformed HTML."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closes"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[position:])
    return parser.lines()


class _PageParser:
    def __init__(self) -> None:
        root = Element("")
        root.box = root
        self._elements, self._open = [root], [root]
        self._open_tags = Counter()
        self._blocks: list[tuple[int, list[_TextRun]]] = []
        self._runs: list[_TextRun] = []
        self._edges = 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block(tag)
            if tag != "br":
                self.close("p")
        if tag == "a" or (
            tag in ("li", "td", "dt", "dd") and self._open[-1].tag == tag
        ):
            self.close(tag)
        if tag in _VOID_TAGS or (
            tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(
            tag,
            f"{tag} {attributes.get('class', '')}",
            parent,
            holds_title=tag in ("h1", "main"),
        )
        element.box = element if tag in _CONTAINER_TAGS else parent.box
        element.article = parent.article or (element if tag == "article" else None)
        element.in_main = parent.in_main or "main" in (tag, attributes.get("role"))
        element.is_unseen = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or _is_hidden(tag, attributes)
        )
        element.is_furniture = _is_boilerplate(
            tag, attributes, parent.article is not None
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        # The end tag of a misnested inline element must not close block elements opened inside it.
        while (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block(self._open[-1].tag)
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.is_unseen:
            text = unescape(_OVERLONG_REFERENCE.sub("&#0", raw_text))
            self._runs.append(
                _TextRun(
                    text, element, self._open_tags["a"] > 0, self._open_tags["h1"] > 0
                )
            )
            if self._open_tags["p"]:
                element.paragraph_length += len(text)

    def _end_block(self, tag: str) -> None:
        if any(not run.text.isspace() for run in self._runs):
            self._blocks.append((self._edges, self._runs))
            self._edges = 0
        self._runs = []
        self._edges += tag in _CONTAINER_TAGS

    def lines(self) -> list[Line]:
        self._end_block("")
        self._settle_furniture()
        lines, gap = [], 0
        for num_boundaries, runs in self._blocks:
            content_runs = [run for run in runs if not run.element.is_furniture]
            text = " ".join("".join(run.text for run in content_runs).split())
            gap += num_boundaries + (not text)
            if text:
                link_length = sum(
                    len(" ".join(run.text.split()))
                    for run in content_runs
                    if run.is_link
                )
                lines.append(
                    Line(
                        text,
                        link_length,
                        gap,
                        content_runs[0].element.box,
                        content_runs[0].is_title,
                    )
                )
                lines[-1].box.lines += 1
                gap = 0
        return lines

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, exempting wrappers with the title and most paragraph text."""
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.holds_title |= element.holds_title
            element.parent.paragraph_length += element.paragraph_length
        for element in elements:
            is_wrapper = (
                element.tag != "header"
                and element.holds_title
                and 2 * element.paragraph_length > root.paragraph_length
            )
            element.is_furniture = element.parent.is_furniture or (
                element.is_furniture and not is_wrapper
            )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", ""))
    return bool(hidden) and tag not in ("html", "body")


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    indicators = {tag} & _BOILERPLATE_TAGS | {
        attributes.get("role")
    } & _BOILERPLATE_ROLES
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {part.lower() for part in _NAME_PART.findall(name)}
        in_article |= bool(words & _ARTICLE_WORDS)
        if not words & _MODIFIER_WORDS:
            indicators |= words & _BOILERPLATE_WORDS
    # An article's own header contains its title, so it is not boilerplate.
    return bool(indicators - {"header"} if in_article else indicators)
