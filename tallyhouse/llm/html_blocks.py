"""Split an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Block-level elements, void elements (no end tag), and elements not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Raw text elements: everything up to the end tag is neither displayed nor parsed as markup.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Classes and ids with these prefixes describe the page or its topic, not the element itself.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Elements whose end tag may be omitted before a sibling.
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Unterminated markup consumes the rest of the page, as it does in a browser.
_MARKUP = re.compile(
    rf"""<(?: (?P<raw>{"|".join(_RAW_TAGS)}) (?=[\s>]) .*? (?:</(?P=raw)\b[^>]*>? | \Z)
            | (?P<closing>/?) (?P<tag>[a-z][^\s/>]*)
              (?P<attributes>(?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?
            | !(?=--) .*? (?:--> | \Z)
            | [!?/] [^>]* >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python limits the length of integer strings, so overlong numeric character references are
# shortened to equivalent ones.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

UNMARKED, IN_MAIN, IN_ARTICLE = range(3)


class Block(NamedTuple):
    """A block of text, such as a paragraph or heading.

    Attributes:
        link_share: link density, the fraction of non-whitespace characters inside links.
        marked: ``UNMARKED``, ``IN_MAIN`` or ``IN_ARTICLE``.
        family: sequence numbers of the block's element and its block-level parent.
    """

    text: str
    tag: str
    link_share: float
    marked: int
    family: tuple[int, int]


class _Scope(NamedTuple):
    """Parser state inside an open element. ``unseen`` is non-visible, ``furniture`` boilerplate."""

    tag: str = ""
    block_tag: str = "body"
    family: tuple[int, int] = (0, 0)
    marked: int = UNMARKED
    unseen: bool = False
    furniture: bool = False
    form: bool = False
    link: bool = False


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, skipping those marked as hidden or boilerplate."""
    reader = _BlockReader()
    pos = int(html.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
    for match in _MARKUP.finditer(html):
        start, end = match.span()
        if start > pos:
            reader.add_text(html[pos:start])
        _, closing, tag, attributes = match.groups()
        if closing:
            reader.close_element(tag.lower())
        elif tag:
            reader.open_element(tag.lower(), attributes)
        pos = end
    reader.add_text(html[pos:])
    reader.end_block()
    return reader.blocks


class _BlockReader:
    """Tracks the stack of open elements and buffers the text between block boundaries."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._scopes = [_Scope()]
        self._open = defaultdict(int)
        self._elements = 0
        self._texts: list[str] = []
        self._home = _Scope()
        self._linked = 0
        self._after_break = False

    def open_element(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            current_tag = self._scopes[-1].block_tag
            if current_tag == "p" or (
                current_tag in _IMPLICITLY_CLOSED_TAGS
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close_element(current_tag)
        if tag not in _VOID_TAGS and not (
            tag in _NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._scopes.append(self._enter(tag, attributes))
            self._open[tag] += 1

    def close_element(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_block()

    def add_text(self, data: str) -> None:
        scope = self._scopes[-1]
        if scope.unseen or scope.furniture or scope.form:
            return
        data = unescape(_LONG_REFERENCE.sub(r"&#\1", data) if "&#" in data else data)
        self._texts.append(data)
        if data and not data.isspace():
            self._home, self._after_break = scope, False
            if scope.link:
                self._linked += sum(map(len, data.split()))

    def end_block(self) -> None:
        if not self._texts:
            return
        words = "".join(self._texts).split()
        scope = self._home
        if text := " ".join(words):
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, scope.block_tag, link_density, scope.marked, scope.family)
            )
        self._texts, self._linked, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        self._texts.append(" ")
        self._after_break = True

    def _enter(self, tag: str, raw_attributes: str) -> _Scope:
        (
            _,
            block_tag,
            element_ids,
            region,
            is_hidden,
            is_boilerplate,
            in_form,
            in_link,
        ) = self._scopes[-1]
        pairs = _ATTRIBUTE.findall(raw_attributes) if raw_attributes else ()
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        role = attributes.get("role")
        if tag in _BLOCK_TAGS:
            self._elements += 1
            block_tag = tag
            element_ids = (self._elements, element_ids[0])
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        if "main" in (tag, role):
            region = max(region, IN_MAIN)
            is_boilerplate = False
            in_form = False
        elif "article" in (tag, role) or attributes.get("itemprop") == "articleBody":
            region, in_form = IN_ARTICLE, False
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS
        in_form = in_form or tag == "form"
        is_boilerplate = (
            is_boilerplate
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not region)
        )
        if attributes and not is_boilerplate and tag not in ("html", "body"):
            is_hidden = is_hidden or _is_hidden(attributes)
            is_boilerplate = role in _BOILERPLATE_ROLES or _has_boilerplate_name(
                attributes
            )
        in_link = in_link or (tag == "a" and "href" in attributes)
        return _Scope(
            tag,
            block_tag,
            element_ids,
            region,
            is_hidden,
            is_boilerplate,
            in_form,
            in_link,
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    element_names = " ".join(
        name for name in names if not name.startswith(_DESCRIPTIVE_PREFIXES)
    )
    return any(
        word.lower() in _BOILERPLATE_NAMES for word in _NAME_WORD.findall(element_names)
    )
