"""Parse an HTML page into a sequence of text blocks, each with its path of ancestor elements."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements that start a new text block. All others are treated as inline and are not recorded.
BLOCK_TAGS = """
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol option p pre section select summary
    table td th tr ul""".split()

# Keywords in class, id and role attributes that indicate an element's role.
ROLE_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toolbar topbar",
    "header": "header masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "content": "article content entry main post story",
}
TAG_TO_ROLE = {
    **{
        "nav": "menu",
        "menu": "menu",
        "header": "header",
        "footer": "footer",
        "aside": "sidebar",
        "dialog": "notice",
    },
    **dict.fromkeys(["form", "button", "select", "label"], "form"),
    **dict.fromkeys(["article", "main"], "content"),
}

# A path is encoded as a bitmask with one bit per tag or role.
PATH_BITS = {
    name: 1 << i
    for i, name in enumerate([*BLOCK_TAGS, *(f".{role}" for role in ROLE_KEYWORDS)])
}
BOILERPLATE_MASK = sum(
    PATH_BITS[f".{role}"] for role in ROLE_KEYWORDS if role != "content"
)

_HIDDEN_BIT = 1 << len(PATH_BITS)
_TAG_BITS = {
    tag: PATH_BITS[tag] | PATH_BITS.get(f".{TAG_TO_ROLE.get(tag)}", 0)
    for tag in BLOCK_TAGS
}
_WORD_BITS = {
    word: PATH_BITS[f".{role}"]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}

# Elements whose content is not rendered as text. The parser skips to their end tag.
_SKIPPED_TAGS = "script style title textarea noscript noframes iframe template svg canvas video audio object".split()
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}
_RAW_TEXT_TAGS = {"script", "style", "title", "textarea"}
# Maps a start tag to the open elements it implicitly closes. Any block element also closes an open <p>.
_IMPLIED_END_TAGS = {"li": {"li"}, "option": {"option"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(["td", "th"], {"td", "th"}) | dict.fromkeys(
    ["dd", "dt"], {"dd", "dt"}
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _parse_attribute_bits(attributes: str) -> int:
    bits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _NAME_WORD.findall(value):
                bits |= _WORD_BITS.get(word.lower(), 0)
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            bits |= _HIDDEN_BIT
    return bits


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits (already beyond Unicode), as int() rejects thousands of digits.
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


@dataclass
class Page:
    """Blocks and elements as parallel lists in document order. Element 0 is the root; parents precede children."""

    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    holders: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    marks: list[int] = field(default_factory=lambda: [0])


class _PageParser:
    """A linear-time HTML parser with browser-like tolerance for malformed markup."""

    def __init__(self) -> None:
        self.page = Page()
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_depth = self._link_chars = 0

    def read(self, markup: str) -> Page:
        pos = 0
        while match := _MARKUP.search(markup, pos):
            if match.start() > pos:
                self._add_text(markup[pos : match.start()])
            pos, (closing, tag, attributes) = match.end(), match.groups("")
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in _SKIPPED_TAG_END_PATTERNS:
                self._start(tag, attributes)
            elif tag in _RAW_TEXT_TAGS or not attributes.endswith("/"):
                pos = _SKIPPED_TAG_END_PATTERNS[tag].search(markup, pos).end()
        self._add_text(markup[pos:])
        self._end_block()
        return self.page

    def _add_text(self, text: str) -> None:
        self._pieces.append(_decode_entities(text))
        if self._link_depth:
            self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            parent = self._open[-1][1]
            if text and not self.page.marks[parent] & _HIDDEN_BIT:
                self.page.texts.append(text)
                self.page.link_chars.append(min(self._link_chars, len(text)))
                self.page.holders.append(parent)
            self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _TAG_BITS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            parent = self._open[-1][1]
            self._open.append((tag, len(self.page.parents)))
            self._open_tags[tag] += 1
            self.page.parents.append(parent)
            attribute_bits = _parse_attribute_bits(attributes) if attributes else 0
            self.page.marks.append(
                _TAG_BITS[tag] | attribute_bits | self.page.marks[parent] & _HIDDEN_BIT
            )
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        elif self._open_tags.get(tag):
            self._end_block()
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def _close_innermost(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag


def read_page(markup: str) -> Page:
    """Parse HTML into its visible text blocks, decoding entities and collapsing whitespace."""
    return _PageParser().read(markup.removeprefix("\ufeff"))
