"""Tokenize an HTML page into block-level start tags, end tags and text blocks.

A token's key is a hash of its DOM path, so the same tag or text under different paths gets different keys.
Malformed HTML is tolerated: unclosed elements are closed with their parent or at the end of the page.
"""

import html
import re
import string
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# A token's kind is its key modulo NUM_TOKEN_KINDS. CONTAINER, HEADING and BLOCK are start tags.
NUM_TOKEN_KINDS = 8
TEXT, CLOSE, CONTAINER, HEADING, BLOCK = range(5)

# HTML tags grouped by their effect on text flow.
_CONTAINER_TAGS = frozenset(
    "html body main article section div center table tr td".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = frozenset(
    "p pre blockquote ul ol li dl dt dd thead tbody tfoot th caption figure figcaption address details summary "
    "header hgroup".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"tr"},
    "p": _CONTAINER_TAGS
    | _HEADING_TAGS
    | _BLOCK_TAGS
    | {"nav", "aside", "footer", "form"},
}

# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select noscript template svg iframe".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar complementary related share sharing "
    "social newsletter subscribe cookie cookies consent notice popup modal comment comments replies".split()
)
# A class such as has-sidebar describes the surrounding layout, not the element itself.
_LAYOUT_WORDS = frozenset("has with without no tag category".split())
# A header nested in one of these tags, or with one in its class/id/role, belongs to the article.
_ARTICLE_WORDS = frozenset("article main post entry story".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Parts of a class or id that may vary between pages: numeric IDs and every class after the first.
_PAGE_SPECIFIC = re.compile(r"\d{2,}|[-_]\d+|\s.*")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Token(NamedTuple):
    """A tag or text block. ``weight`` scores ``text`` as article content by counting its non-link characters.

    Boilerplate and menu items have empty text and zero weight.
    """

    key: int
    tag: str
    text: str = ""
    weight: int = 0


@dataclass
class _Element:
    key: int
    tag: str
    is_furniture: bool
    weight_before: int = 0
    headlines_before: int = 0
    children: dict[str, int] = field(default_factory=dict)


def tokenize(page: str) -> list[Token]:
    """Return a page's tokens in document order, skipping scripts, styles, comments and inline tags.

    An element that looks like boilerplate but contains an h1 and most of the text, such as a form around
    the whole page, is a wrapper. If any are found, the page is parsed again with them treated as content.
    """
    parser = _PageParser(wrappers=())
    tokens = parser.read(page)
    return (
        _PageParser(wrappers).read(page)
        if (wrappers := parser.wrappers_found())
        else tokens
    )


class _PageParser:
    def __init__(self, wrappers: Collection[int]) -> None:
        self._wrappers = wrappers
        self._tokens: list[Token] = []
        self._path = [_Element(0, "", False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._weight = self._page_weight = self._headlines = 0
        self._headed_furniture: dict[int, int] = {}

    def read(self, page: str) -> list[Token]:
        position = 0
        for match in _MARKUP.finditer(page):
            self._text(page[position : match.start()])
            position = match.end()
            _, closing_slash, tag, raw_attributes = match.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attributes)
        self._text(page[position:])
        self._end_block()
        while len(self._path) > 1:
            self._close()
        return self._tokens

    def wrappers_found(self) -> set[int]:
        return {
            key
            for key, weight in self._headed_furniture.items()
            if 2 * weight > self._page_weight
        }

    def _text(self, raw: str) -> None:
        if raw:
            self._pieces.append(
                html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._weight += (
                0 if self._in_link else len(self._pieces[-1].strip(" \t\r\n\xa0|·»>"))
            )

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in raw_attributes.lower()
        elif tag in _VOID_TAGS:
            self._text(" " if tag in ("br", "hr") else "")
        else:
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            is_boilerplate = self._is_furniture(tag, attributes)
            if _is_block(tag) or (is_boilerplate and not raw_attributes.endswith("/")):
                self._open(tag, attributes, is_boilerplate)

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif _is_block(tag) or tag == "br":
            self._end_block()

    def _open(self, tag: str, attributes: dict[str, str], is_boilerplate: bool) -> None:
        self._end_block()
        while tag in _IMPLICITLY_CLOSED_BY.get(self._path[-1].tag, ()):
            self._close()
        parent = self._path[-1]
        label = _PAGE_SPECIFIC.sub(
            "", attributes.get("class") or attributes.get("id", "")
        )
        if not label and tag in _CONTAINER_TAGS and not self._open_tags["article"]:
            # Layout containers without a class or id can only be distinguished by sibling index.
            label = parent.children[tag] = parent.children.get(tag, 0) + 1
        kind = (
            CONTAINER
            if tag in _CONTAINER_TAGS
            else HEADING if tag in _HEADING_TAGS else BLOCK
        )
        key = _token_key(parent.key, f"{tag} {label}", kind)
        is_boilerplate = (is_boilerplate and key not in self._wrappers) or (
            parent.is_furniture and tag != "main"
        )
        self._path.append(
            _Element(key, tag, is_boilerplate, self._page_weight, self._headlines)
        )
        self._open_tags[tag] += 1
        self._tokens.append(Token(key, tag))

    def _close(self) -> str:
        self._end_block()
        element = self._path.pop()
        self._open_tags[element.tag] -= 1
        self._in_link = False
        if (
            element.is_furniture
            and self._headlines > element.headlines_before
            and element.tag != "header"
        ):
            self._headed_furniture[element.key] = (
                self._page_weight - element.weight_before
            )
        self._headlines += element.tag == "h1"
        self._tokens.append(
            Token(element.key // NUM_TOKEN_KINDS * NUM_TOKEN_KINDS + CLOSE, element.tag)
        )
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._path[-1]
            is_menu = (
                not self._weight
                and not self._open_tags["article"]
                and element.tag not in ("p", *_HEADING_TAGS)
            )
            content = () if element.is_furniture or is_menu else (text, self._weight)
            self._tokens.append(
                Token(_token_key(element.key, text, TEXT), element.tag, *content)
            )
        self._page_weight += self._weight
        self._pieces, self._weight = [], 0

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in _BOILERPLATE_TAGS or not (attributes or tag == "header"):
            return tag in _BOILERPLATE_TAGS
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            return True
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).split()
        word_sets = [
            {word.lower().rstrip(string.digits) for word in _WORD.findall(name)}
            for name in names
        ]
        words = {tag}.union(
            *(word_set for word_set in word_sets if not word_set & _LAYOUT_WORDS)
        )
        is_page_header = "header" in words and _ARTICLE_WORDS.isdisjoint(
            [*words, *+self._open_tags]
        )
        return tag not in ("html", "body", "main") and (
            is_page_header or bool(words & _BOILERPLATE_WORDS)
        )


def _is_block(tag: str) -> bool:
    return tag in _BLOCK_TAGS or tag in _CONTAINER_TAGS or tag in _HEADING_TAGS


def _token_key(parent_key: int, content: str, kind: int) -> int:
    return (xxh3_64_intdigest(content, parent_key) >> 4) * NUM_TOKEN_KINDS + kind
