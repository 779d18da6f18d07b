"""Binary features for a page's text blocks, based on ancestor tags, text and position."""

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.dom import BOILERPLATE_MASK, TRAIT_BITS, Element, Page

# Tags that structure text within an article rather than separate it from the rest of the page.
_TEXT_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup ol p pre
    table tbody tfoot th thead tr ul""".split()
)
# Headings of sections that follow an article, and keywords typical of notices and footers.
_APPENDIX_HEADING = re.compile(
    r"(?i)[\W\d]*(?:(?:readers? )?comments?|replies|responses|leave a (?:reply|comment)"
    r"|related(?: articles| posts| stories)?|kommentare|commentaires|comentarios)[\W\d]*"
)
_BOILERPLATE_KEYWORDS = (
    "©",
    "rights reserved",
    "cookies",
    "subscribe",
    "advertisement",
    "sponsored",
)
_LENGTH_THRESHOLDS = (15, 40, 100, 250)
_LINK_DENSITY_THRESHOLDS = (0.01, 0.4, 0.8)

FEATURES = (
    *TRAIT_BITS,
    "always",
    "in furniture",
    "in an appendix",
    "in the marked article",
    "outside the marked article",
    "in the core",
    "boxed within the core",
    "before the core",
    "after the core",
    "is the page's headline",
    "before the page's headline",
    "among links",
    "ends a sentence",
    "is small print",
    *(f"length class {bucket}" for bucket in range(len(_LENGTH_THRESHOLDS) + 1)),
    *(f"link class {bucket}" for bucket in range(len(_LINK_DENSITY_THRESHOLDS) + 1)),
)
_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}


def unpack_feature_bits(bitmasks: np.ndarray | list[int]) -> np.ndarray:
    """Unpack feature bitmasks into a matrix with one column per feature."""
    return (
        np.asarray(bitmasks, np.int64)[:, None] >> np.arange(len(FEATURES)) & 1
    ).astype(float)


def extract_block_features(page: Page) -> list[int]:
    """Return a bitmask of ``FEATURES`` for each block."""
    structure = _PageStructure(page)
    core = structure.find_core()
    core_roots = {core} | {
        candidate for candidate in page.elements if candidate.is_twin_of(core)
    }
    in_core = structure.inside(core_roots)
    articles = [
        ancestor
        for ancestor in _iter_self_and_ancestors(core)
        if ancestor.traits & TRAIT_BITS["article"]
    ]
    article = next(
        (ancestor for ancestor in articles if ancestor.tag == "article"),
        articles[0] if articles else None,
    )
    in_article = structure.inside(core_roots | {article})

    position_feature, bitmasks = "before the core", []
    for index, (text, link_density, element) in enumerate(page.blocks):
        traits = structure.traits[element.number]
        container = structure.boxes[element.number]
        if in_core[element.number]:
            position_feature = "after the core"
        bitmasks.append(
            traits
            | _FEATURE_BITS["always"]
            | _FEATURE_BITS["in furniture"] * bool(traits & BOILERPLATE_MASK)
            | _FEATURE_BITS["in an appendix"] * structure.in_appendix[index]
            | _FEATURE_BITS["in the marked article"]
            * bool(article and in_article[element.number])
            | _FEATURE_BITS["outside the marked article"]
            * bool(article and not in_article[element.number])
            | _FEATURE_BITS[
                "in the core" if in_core[element.number] else position_feature
            ]
            | _FEATURE_BITS["boxed within the core"]
            * (in_core[container.number] and container not in core_roots)
            | _FEATURE_BITS["is the page's headline"] * (index == structure.headline)
            | _FEATURE_BITS["before the page's headline"] * (index < structure.headline)
            | _FEATURE_BITS["among links"]
            * (
                2 * structure.linked[container.number]
                > structure.size[container.number]
            )
            | _FEATURE_BITS["ends a sentence"] * (text[-1] in ".!?。")
            | _FEATURE_BITS["is small print"] * structure.is_small_print[index]
            | _FEATURE_BITS["length class 0"] << bisect(_LENGTH_THRESHOLDS, len(text))
            | _FEATURE_BITS["link class 0"]
            << bisect(_LINK_DENSITY_THRESHOLDS, link_density)
        )
    return bitmasks


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


class _PageStructure:
    """Page-level structure and statistics, stored in lists indexed by element or by block.

    An element's *container* (see ``boxes``) is the nearest ancestor, or the element itself, that
    groups blocks. The *core* is the main content element: the one with the most body text of its
    own, weighted by markup and keyword signals.
    """

    def __init__(self, page: Page):
        self._page = page
        self.size, self.linked, self._blocks = (
            [0] * len(page.elements) for _ in range(3)
        )
        for text, link_density, element in page.blocks:
            self.size[element.number] += len(text)
            self.linked[element.number] += len(text) * link_density
            self._blocks[element.number] += 1
        for totals in (self.size, self.linked, self._blocks):
            for element in page.elements[:0:-1]:
                totals[element.parent.number] += totals[element.number]

        self.headline = self._find_headline()
        headline_element = (
            page.blocks[self.headline].element if self.headline >= 0 else None
        )
        self._around_headline = set(_iter_self_and_ancestors(headline_element))
        self.traits, self.boxes = [0], page.elements[:1]
        for element in page.elements[1:]:
            groups_blocks = (
                self._blocks[element.number] > 1 and element.tag not in _TEXT_TAGS
            )
            is_container = groups_blocks or element.traits & TRAIT_BITS["article"]
            self.boxes.append(
                element if is_container else self.boxes[element.parent.number]
            )
            self.traits.append(
                self.traits[element.parent.number] | self._own_traits(element)
            )

        lowercase_texts = (block.text.lower() for block in page.blocks)
        self.is_small_print = [
            any(map(text.__contains__, _BOILERPLATE_KEYWORDS))
            for text in lowercase_texts
        ]
        self.in_appendix = list(self._appendices())

    def inside(self, roots: set[Element | None]) -> list[bool]:
        """Return whether each element is one of ``roots`` or a descendant of one."""
        flags = [self._page.elements[0] in roots]
        for element in self._page.elements[1:]:
            flags.append(element in roots or flags[element.parent.number])
        return flags

    def find_core(self) -> Element:
        """Return the element with the highest content score.

        Text is down-weighted by the amount of text before it, since comments follow an article.
        """
        scores = [0.0] * len(self._page.elements)
        cumulative_length = 0.0
        for index, (text, link_density, element) in enumerate(self._page.blocks):
            traits = self.traits[element.number]
            container = self.boxes[element.number]
            if traits & BOILERPLATE_MASK or self.in_appendix[index]:
                continue
            is_unlikely_content = index < self.headline or self.is_small_print[index]
            effective_length = (
                len(text)
                * (1 - link_density) ** 2
                * (0.2 if is_unlikely_content else 1)
            )
            weight = (
                effective_length
                * (1 - cumulative_length / self.size[0])
                * (20 if traits & TRAIT_BITS["article"] else 1)
            )
            cumulative_length += effective_length
            # A standalone block may be the whole article or one of several in the same container.
            is_standalone = element is not container and element.tag not in _TEXT_TAGS
            scores[element.number] += weight * is_standalone
            scores[container.number] += weight * (0.7 if is_standalone else 1)
            if container.parent:
                parent_factor = 1 if container.tag == "section" else 0.2
                scores[self.boxes[container.parent.number].number] += (
                    parent_factor * weight
                )
        if self.headline >= 0:
            scores[
                self.boxes[self._page.blocks[self.headline].element.number].number
            ] *= 3
        return self._page.elements[max(range(len(scores)), key=scores.__getitem__)]

    def _find_headline(self) -> int:
        """Return the index of the h1 block most likely to title the article, not the site, or -1."""
        scores = {}
        for index, (text, link_density, element) in enumerate(self._page.blocks):
            traits = element.inherited
            in_article = bool(traits & TRAIT_BITS["article"])
            is_logo = not in_article and (
                link_density == 1 or traits & TRAIT_BITS["header"]
            )
            if traits & TRAIT_BITS["headline"] and not is_logo:
                is_boilerplate = traits & BOILERPLATE_MASK & ~TRAIT_BITS["header"]
                scores[index] = (
                    not is_boilerplate,
                    in_article,
                    self._page.title.startswith(text),
                )
        return max(scores, key=scores.get, default=-1)

    def _own_traits(self, element: Element) -> int:
        """Return the element's traits, clearing the boilerplate bits for page wrappers.

        An element that wraps most of the page and its headline is not boilerplate, regardless of
        its tag or name.
        """
        if element in self._around_headline:
            is_page_wrapper = self.size[element.number] > 0.5 * self.size[0]
        else:
            is_generic_container = (
                element.tag in ("div", "form") and self._blocks[element.number] > 2
            )
            is_page_wrapper = (
                is_generic_container and self.size[element.number] == self.size[0]
            )
        return element.traits & ~BOILERPLATE_MASK if is_page_wrapper else element.traits

    def _appendices(self) -> Iterator[bool]:
        """Yield whether each block is in an appendix, such as comments or related articles.

        An appendix extends from its heading to the end of that heading's container.
        """
        appendix_mask = None
        for text, _, element in self._page.blocks:
            if appendix_mask and not appendix_mask[element.number]:
                appendix_mask = None
            if (
                not appendix_mask
                and len(text) < 40
                and _APPENDIX_HEADING.fullmatch(text)
            ):
                is_heading = element.traits & TRAIT_BITS["heading"]
                appendix_mask = (
                    self.inside({self.boxes[element.number]}) if is_heading else None
                )
            yield appendix_mask is not None
