"""Parse possibly malformed HTML into a tree of containers and their text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)"""
    r"""|(script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"""
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|[!?][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories. Any other element is inline: its text continues the current block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre address figcaption caption summary legend".split()
)
WRAPPER_TAGS = frozenset(
    "div main article section header footer nav aside form center td th fieldset dialog"
    " menu".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS.union(
    WRAPPER_TAGS,
    "ul ol li dl dt dd table thead tbody tfoot tr blockquote figure details hgroup".split(),
)
BREAK_TAGS = frozenset(["br", "hr"])
NON_NESTING_TAGS = BREAK_TAGS.union(
    "html head body area base col embed img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to ``p``.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in a class or id.
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select label template svg canvas video audio"
    " object".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alert alertdialog menu".split()
)
BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pagination pager"
    " header masthead footer foot copyright sidebar side aside rail widget related recommended"
    " trending popular ad ads adv advert adverts advertisement advertising adsbygoogle sponsor"
    " sponsored promo banner cookie cookies consent gdpr notice alert disclaimer popup modal"
    " overlay newsletter subscribe signup login share sharing social comment comments reply replies"
    " discussion disqus".split()
)
# Suffixes appended to a keyword without a separator, as in ``commentlist``.
COMPOUND_SUFFIX_PATTERN = re.compile(
    r"(?:area|bar|block|box|form|list|section|wrap|wrapper)\Z"
)
# A class that starts with one of these describes the page, as in ``has-sidebar``.
STATE_WORDS = frozenset("has with no without tag category".split())


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element.

    ``names`` holds its classes and id, and ``is_furniture`` flags it as boilerplate or hidden.
    """

    tag: str
    names: tuple[str, ...]
    parent: int
    is_furniture: bool


@dataclass(slots=True)
class TextBlock:
    """A run of text within one element, with whitespace collapsed."""

    element: int
    text: str
    n_links: int
    link_chars: int


class HtmlTree:
    """A parsed page: ``elements`` in pre-order (body at index 0), ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", (), 0, False)]
        self.blocks: list[TextBlock] = []
        self._open = [0]
        self._n_open: dict[str, int] = defaultdict(int)
        # Inline boilerplate is skipped until its end tag or the end of the enclosing block.
        self._skipped_tag = ""
        self._skip_depth = 0
        self._skipped_in = 0
        self._pieces: list[str] = []
        self._in_link = False
        self._n_links = 0
        self._link_chars = 0

        parts = MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._pieces.append(unescape(parts[0]))
        for slash, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text and not self._skip_depth:
                self._pieces.append(unescape(text))
                if self._in_link:
                    self._link_chars += len(self._pieces[-1].strip())
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = IMPLICITLY_CLOSED_BY.get(tag, ())
            while (
                open_tag := self.elements[self._open[-1]].tag
            ) == "p" or open_tag in tags_to_close:
                self._close()
            names, is_boilerplate = self._described(tag, attributes)
            is_boilerplate = (
                is_boilerplate or tag in BOILERPLATE_TAGS or self._skip_depth > 0
            )
            self.elements.append(Element(tag, names, self._open[-1], is_boilerplate))
            self._open.append(len(self.elements) - 1)
            self._n_open[tag] += 1
        elif (
            tag in NON_NESTING_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            if tag in BREAK_TAGS:
                self._end_block()
        elif self._skip_depth:
            self._skip_depth += tag == self._skipped_tag
        elif tag in BOILERPLATE_TAGS or self._described(tag, attributes)[1]:
            self._skipped_tag, self._skip_depth, self._skipped_in = (
                tag,
                1,
                self._open[-1],
            )
        elif tag == "a" and "href" in attributes.lower():
            self._in_link = True
            self._n_links += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._n_open[tag]:
                while self._close() != tag:
                    pass
        elif self._skip_depth:
            self._skip_depth -= tag == self._skipped_tag
        elif tag == "a":
            self._in_link = False

    def _close(self) -> str:
        closed_index = self._open.pop()
        if self._skip_depth and closed_index == self._skipped_in:
            self._skip_depth = 0
        self._in_link = False
        tag = self.elements[closed_index].tag
        self._n_open[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    TextBlock(self._open[-1], text, self._n_links, link_chars)
                )
            self._pieces, self._n_links, self._link_chars = [], 0, 0

    def _described(self, tag: str, attributes: str) -> tuple[tuple[str, ...], bool]:
        """Parse attributes into the classes and id, and a flag for boilerplate or hidden markup."""
        if not attributes:
            return (), False
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = (*attrs.get("class", "").split(), *attrs.get("id", "").split())
        keywords = {word for name in names for word in _extract_name_keywords(name)}
        # Avoid false positives: headings may use a "header" class, and syntax highlighters use
        # "comment" for code comments.
        if tag in HEADING_TAGS:
            keywords.discard("header")
        if self._n_open["pre"]:
            keywords.discard("comment")
        return names, (
            not BOILERPLATE_WORDS.isdisjoint(keywords)
            or "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or attrs.get("role") in BOILERPLATE_ROLES
            or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )


def _extract_name_keywords(name: str) -> list[str]:
    """Split a class or id into the keywords that describe the element's purpose."""
    words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
    if words and words[0] in STATE_WORDS:
        return []
    return words + [COMPOUND_SUFFIX_PATTERN.sub("", word) for word in words]
