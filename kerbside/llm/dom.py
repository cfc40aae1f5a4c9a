"""Parses HTML, including malformed markup, into an outline of structural elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

PLAIN, ARTICLE, FURNITURE = 0, 1, 2

# HTML tags grouped by their effect on text. Unlisted tags are treated as inline.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption hgroup hr legend li p pre summary th tr".split()
)
_TEXT_BLOCK_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center details div dl fieldset figure main ol section table td ul".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)
# Keywords in a class, id or role attribute that mark an element as an article or as boilerplate.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup
    promo related share sidebar social sponsor sponsored subscribe""".split()
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (?P<raw>{"|".join(_RAW_TEXT_TAGS)})(?=[\s/>]) {_ATTRIBUTES} (?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile("&#([0-9]{9,})")


@dataclass
class Branch:
    """The elements of a page that share a DOM path of tags and names. Parents are listed before their children."""

    path: int
    parent: int
    tag: str
    role: int
    children: list[str] = field(default_factory=list)
    has_title: bool = False
    chars: int = 0


class Outline:
    """A page's ``branches`` and its text ``blocks``, stored as (branch index, text) in document order.

    Paragraphs, headings and list items belong to their container's branch, unless they are named (by
    class, id or role) or have no container. Text that a browser would not render as prose is skipped.
    """

    def __init__(self, markup: str):
        self.branches = [Branch(0, 0, "body", PLAIN)]
        self.blocks = []
        self._numbers, self._pieces = {}, []
        # Stack of open elements: (tag, branch index, whether its text is hidden).
        self._open = [("", 0, False)]
        self._open_tags = Counter()
        pos = 0
        for match in _MARKUP.finditer(markup):
            self._text(markup[pos : match.start()])
            pos = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(markup[pos:])
        self._finish_block()
        self._excuse_wrappers()

    def _text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._pieces.append(_unescape_html(text) if "&" in text else text)

    def _finish_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append((self._open[-1][1], text))
                self.branches[self._open[-1][1]].chars += len(text)
            self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._open[-1][0])
            self._finish_block()
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (not is_block and attributes.endswith("/"))
        ):
            self._text(" " if tag == "br" else "")
            return
        names, hidden = _parse_attributes(attributes) if attributes else ([], False)
        _, branch_idx, parent_hidden = self._open[-1]
        if is_block:
            self.branches[branch_idx].children.append(tag)
            if tag in _CONTAINER_TAGS or names or not branch_idx:
                branch_idx = self._branch(branch_idx, tag, names)
            self.branches[branch_idx].has_title |= tag in ("h1", "main")
        elif not (hidden := hidden or tag in _NON_TEXT_TAGS) and not parent_hidden:
            return
        self._open.append((tag, branch_idx, parent_hidden or hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self._finish_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags.get(tag):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def _branch(self, parent_idx: int, tag: str, names: list[str]) -> int:
        path_hash = (
            xxhash.xxh3_64_intdigest(
                " ".join([tag, *names]).encode(), self.branches[parent_idx].path
            )
            >> 1
        )
        if path_hash not in self._numbers:
            self._numbers[path_hash] = len(self.branches)
            boilerplate_hints = _BOILERPLATE_WORDS.intersection(
                names
            ) | _BOILERPLATE_TAGS.intersection([tag])
            in_article = self._open_tags.get("article")
            if in_article or not _ARTICLE_WORDS.isdisjoint(names):
                # An article's own header contains its title, so it is not boilerplate.
                boilerplate_hints -= {"header"}
            role = (
                FURNITURE
                if boilerplate_hints
                else ARTICLE if in_article and tag in _HEADING_TAGS else _role_of(tag)
            )
            self.branches.append(Branch(path_hash, parent_idx, tag, role))
        return self._numbers[path_hash]

    def _excuse_wrappers(self) -> None:
        """Clear the boilerplate role of wrappers (a form, ``with-sidebar``) that hold the title and main content."""
        for branch in reversed(self.branches[1:]):
            self.branches[branch.parent].chars += branch.chars
            self.branches[branch.parent].has_title |= branch.has_title
        for branch in self.branches:
            has_main_content = (
                branch.tag in ("article", "main")
                or 2 * branch.chars > self.branches[0].chars
            )
            may_be_wrapper = (
                branch.role == FURNITURE
                and branch.tag not in _BOILERPLATE_TAGS - {"form"}
            )
            if may_be_wrapper and branch.has_title and has_main_content:
                branch.role = _role_of(branch.tag)


def _role_of(tag: str) -> int:
    return ARTICLE if tag == "article" else PLAIN


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role (ignoring digits), and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    raw_names = " ".join(
        values[name] for name in ("class", "id", "role") if name in values
    )
    hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    return [part.lower() for part in _NAME_PARTS.findall(raw_names)], hidden


def _unescape_html(text: str) -> str:
    """Decode character references, truncating long decimal ones to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight already exceed the Unicode range.
    """
    return html.unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
