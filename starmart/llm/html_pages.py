"""Tokenizes possibly malformed HTML into a sequence of block elements and text blocks.

A token's identity (its role) includes its ancestor path, so the same tag or text has different roles on different paths.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTES = re.compile("class|id|role|style", re.IGNORECASE)
# Far outside the Unicode range, and possibly too long for Python to convert to an int.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{20,};?")
# Length allowed for a separator between menu links, as in "Home | News".
_LINK_GAP = 3
_MAX_PLACE = 8

# Inline elements do not break a line of text; void elements have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset("div table td tr".split())
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar sponsor sponsored subscribe".split()
)
# Class names such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element's purpose.
_MODIFIER_PREFIXES = frozenset("category has no tag with without".split())


@dataclass(slots=True, eq=False)
class Token:
    """An element, or a ``text`` block if ``tag`` is empty.

    ``mass`` is a block's character count excluding links, and ``furniture`` flags boilerplate elements.
    """

    role: int
    parent: "Token | None"
    tag: str = ""
    names: str = ""
    furniture: bool = False
    text: str = ""
    mass: int = 0
    depth: int = 0
    children: list["Token"] = field(default_factory=list)


def tokenize(source: str) -> list[Token]:
    """Return the tokens in document order, starting with the page root. A parent always precedes its children."""
    parser = _PageParser()
    leading_text, *parts = _MARKUP.split(source)
    parser.add_text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        *(parts[start::5] for start in range(1, 5)), strict=True
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.tokens


class _PageParser:
    def __init__(self):
        self.tokens = [Token(0, None, "page")]
        self._current = self.tokens[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

    def add_text(self, raw: str) -> None:
        text = (
            html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", raw))
            if "&" in raw
            else raw
        )
        self._pieces.append(text)
        if self._in_link:
            self._linked += len(text) + _LINK_GAP

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                role = _hash_role(text, self._current)
                self._add(
                    Token(
                        role,
                        self._current,
                        text=text,
                        mass=max(len(text) - self._linked, 0),
                    )
                )
            self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
            return
        self._in_link |= tag == "a" and "href" in attributes.lower()
        names, is_boilerplate = (
            _parse_attributes(attributes)
            if _RELEVANT_ATTRIBUTES.search(attributes)
            else ("", False)
        )
        if tag in _INLINE_TAGS:
            # Track an inline element only if it is boilerplate or its end tag could wrongly close one that is.
            if tag in _VOID_TAGS or not (is_boilerplate or self._open[tag]):
                return
            self.end_block()
        else:
            self.end_block()
            if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
                return
            while self._current.tag in (
                "p",
                "head",
            ) or self._current.tag in _CLOSED_BY.get(tag, ()):
                self._pop()
        parent = self._current
        # Distinguish unnamed containers by their sibling index.
        sibling_index = (
            min(len(parent.children), _MAX_PLACE)
            if tag in _LAYOUT_TAGS and not names
            else ""
        )
        role = _hash_role(f"\n{tag} {names}{sibling_index}", parent)
        self._current = self._add(
            Token(role, parent, tag, names, is_boilerplate or tag in _BOILERPLATE_TAGS)
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open[tag]:
            self.end_block()
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.end_block()

    def _add(self, token: Token) -> Token:
        token.depth = token.parent.depth + 1
        self.tokens.append(token)
        token.parent.children.append(token)
        return token

    def _pop(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag


def _hash_role(content: str, parent: Token) -> int:
    return xxh3_64_intdigest(content.encode(), parent.role) >> 1


@lru_cache(maxsize=1 << 12)
def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the words in an element's class, id and role (without digits), and whether it is boilerplate or hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    tokenized_labels = [
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", label)]
        for label in labels
    ]
    words = [
        word
        for label in tokenized_labels
        if label and label[0] not in _MODIFIER_PREFIXES
        for word in label
    ]
    is_hidden = (
        "hidden" in values
        or re.search(r"display\s*:\s*none", values.get("style", "")) is not None
    )
    return " ".join(words), is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words)
