"""Parse a web page into leaf blocks: the runs of text between block-level tags.

Like a browser, the parser tolerates malformed markup. Unclosed elements are closed with their
parent, and unmatched end tags are ignored.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not page text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html label legend li main
    menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = "iframe noscript script style svg template textarea title".split()
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

# Maps each semantic role to the tags and the class, id or role keywords that indicate it.
_ROLE_INDICATORS = {
    "article": (
        "article main",
        "article articlebody content entry main post prose story",
    ),
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    ),
    "header": ("header", "banner header masthead topbar"),
    "footer": ("footer", "contentinfo copyright foot footer legal"),
    "sidebar": ("aside", "aside complementary rail side sidebar widget"),
    "notice": (
        "dialog",
        "alert consent cookie cookies dialog gdpr modal notice paywall popup",
    ),
    "advert": ("", "ad ads adsbygoogle advert advertisement promo sponsor sponsored"),
    "form": ("button form label select", "login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comments discussion disqus replies reply respond responses",
    ),
    "extras": ("", "byline meta recommended related share sharing social tags teaser"),
    "hidden": ("", ""),
}
_TAGS_BY_BLOCK_TYPE = {
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "li dd dt",
    "table": "td th caption",
    "inset": "blockquote figure pre",
}
# Each role and block type is one bit in an element's traits bitmask.
TRAIT_BITS = {
    name: 1 << i for i, name in enumerate([*_ROLE_INDICATORS, *_TAGS_BY_BLOCK_TYPE])
}
BOILERPLATE_MASK = sum(
    TRAIT_BITS[role] for role in _ROLE_INDICATORS if role != "article"
)

_ROLE_BITS_BY_TAG = {
    tag: TRAIT_BITS[role]
    for role, (tags, _) in _ROLE_INDICATORS.items()
    for tag in tags.split()
}
_ROLE_BITS_BY_TAG |= {
    tag: TRAIT_BITS[block_type]
    for block_type, tags in _TAGS_BY_BLOCK_TYPE.items()
    for tag in tags.split()
}
_ROLE_BITS_BY_KEYWORD = {
    keyword: TRAIT_BITS[role]
    for role, (_, keywords) in _ROLE_INDICATORS.items()
    for keyword in keywords.split()
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as has-sidebar or tag-cookies do not describe the element's own role.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:(?:category|has|no|tag|with)[-_][\w-]*|comments-open)"
)


class Element:
    """An element that can contain blocks. ``inherited`` ORs its traits with its ancestors' traits."""

    __slots__ = ("attributes", "inherited", "number", "parent", "tag", "traits")

    def __init__(
        self,
        number: int,
        tag: str,
        attributes: str,
        traits: int,
        parent: "Element | None",
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.traits = traits
        self.inherited = traits | (parent.inherited if parent else 0)

    def is_twin_of(self, other: "Element") -> bool:
        """Return whether ``other`` is a sibling with the same tag and attributes, including a class."""
        same_parent_and_attrs = (self.parent, self.attributes) == (
            other.parent,
            other.attributes,
        )
        return (
            same_parent_and_attrs
            and self.tag == other.tag
            and "class" in self.attributes
        )


class Block(NamedTuple):
    """A run of text with HTML entities decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed HTML page with its ``title``, ``elements`` (parents first) and non-empty ``blocks``."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element(0, "", "", 0, None)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, element that owns its text, whether it is inside a link).
        self._open = [("", self.elements[0], False)]
        self._open_counts = Counter()
        self._text: list[str] = []
        self._linked = 0

        pos = 0
        while tag_match := _MARKUP.search(html, pos):
            if tag_match.start() > pos:
                self._add_text(html[pos : tag_match.start()])
            pos = tag_match.end()
            is_end_tag, tag, attributes = tag_match.groups("")
            tag = tag.lower()
            if tag == "br":
                self._text.append(" ")
            elif tag == "hr":
                self._end_block()
            elif is_end_tag:
                self._close(tag)
            elif tag in _SKIPPED_TAG_END_PATTERNS:
                if not attributes.endswith("/"):
                    end_match = _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos)
                    if tag == "title" and not self.title:
                        self.title = " ".join(
                            _decode_html_entities(html[pos : end_match.start()]).split()
                        )
                    pos = end_match.end()
            elif tag and tag not in _VOID_TAGS:
                self._begin(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._text.append(_decode_html_entities(text))
        if self._open[-1][2]:
            self._linked += len(self._text[-1].strip())

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1), self._open[-1][1])
                )
            self._text, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        traits = _ROLE_BITS_BY_TAG.get(tag, 0)
        if attributes and tag not in ("html", "body") and not self._open_counts["code"]:
            traits |= _parse_attribute_traits(attributes)
        if tag in _BLOCK_TAGS:
            while self._open[-1][1].tag in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ())):
                self._close(self._open[-1][1].tag)
        _, element, in_link = self._open[-1]
        if tag in _BLOCK_TAGS or traits & BOILERPLATE_MASK:
            self._end_block()
            element = Element(len(self.elements), tag, attributes, traits, element)
            self.elements.append(element)
        self._open.append(
            (tag, element, in_link or (tag == "a" and "href" in attributes.lower()))
        )
        self._open_counts[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_counts[tag]:
            open_tag, element, _ = self._open[-1]
            if open_tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                return
            if element is not self._open[-2][1]:
                self._end_block()
            self._open.pop()
            self._open_counts[open_tag] -= 1
            if open_tag == tag:
                return


def _decode_html_entities(text: str) -> str:
    # A numeric reference with thousands of digits is invalid and exceeds Python's int parsing limit.
    return unescape(re.sub(r"&#\d{99,};?", "�", text)) if "&" in text else text


def _parse_attribute_traits(attributes: str) -> int:
    traits = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_IGNORED_CLASS_PATTERN.sub("", value)):
                traits |= _ROLE_BITS_BY_KEYWORD.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            traits |= TRAIT_BITS["hidden"]
    return traits
