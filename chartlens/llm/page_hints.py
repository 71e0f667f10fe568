"""Heuristic element weights based on tags and attributes. No element is excluded outright."""

import re
from collections.abc import Set
from typing import NamedTuple

from chartlens.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    Outline,
)

WORD_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+")
DIGITS_PATTERN = re.compile(r"\d+\b")
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
# Words in a class, id or role that indicate boilerplate rather than article content.
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
# A class name with one of these words describes a state or topic, as in "has-sidebar".
QUALIFIERS = set("category has no tag with without".split())
# Minimum ratio for a name ending in a boilerplate word, since the last word identifies the kind of
# element, as in "site-footer".
LAST_WORD_SHARE = 0.75
LANDMARK_TAGS = ("article", "main")
# A container that wraps only one of these tags is purely presentational.
COMMONLY_WRAPPED_TAGS = HEADING_TAGS | set("blockquote figure pre table".split())

# Weights for text in clearly labelled boilerplate and in a landmark element.
FURNITURE_WEIGHT, LANDMARK_WEIGHT = 0.005, 2
# Fraction of a score that propagates across an element boundary. Text behind a LOW boundary must
# have content on both sides or resemble the content; FIRM requires the former, and HIGH both.
OPEN, LOW, FIRM, HIGH = 1, 0.4, 0.25, 0.2
LONG_ITEM_CHARS = 100


class ElementHints(NamedTuple):
    """An element's ``path`` id, text ``weight`` and score propagation factors."""

    path: int = 0
    weight: float = 1
    inward: float = OPEN
    outward: float = OPEN
    container: str = "body"
    in_landmark: bool = False
    in_header: bool = False
    article: Element | None = None


def _boilerplate_word_ratio(names: str, keywords: Set[str]) -> float:
    """Return the highest keyword ratio of any name: 1 for "ad-banner", 0.5 for "share-price"."""
    ratios = [0]
    for name in DIGITS_PATTERN.sub("", names).split():
        words = [word.lower() for word in WORD_PATTERN.findall(name)]
        if words and QUALIFIERS.isdisjoint(words):
            ratios.append(sum(word in keywords for word in words) / len(words))
            ratios.append(LAST_WORD_SHARE * (words[-1] in keywords))
    return max(ratios)


def name_weight(
    tag: str, attributes: dict[str, str], ignored_words: Set[str] = frozenset()
) -> float:
    """Weight an element by class, role and id, from 1 (neutral) down to ``FURNITURE_WEIGHT``."""
    if not attributes or tag in ("html", "body", "main"):
        return 1
    class_ratio, role_ratio, id_ratio = (
        _boilerplate_word_ratio(
            attributes.get(key, ""), BOILERPLATE_WORDS - ignored_words
        )
        for key in ("class", "role", "id")
    )
    # Heading and section ids are usually title slugs, and an article's classes list its states.
    if tag in HEADING_TAGS or (tag == "section" and id_ratio < 1):
        id_ratio = 0
    ratio = max(class_ratio, role_ratio, id_ratio)
    return 1 if tag == "article" and ratio < 1 else FURNITURE_WEIGHT ** (ratio**2)


def _is_article_header(element: Element, parent_hints: ElementHints) -> bool:
    has_sibling_text = (
        "p" in element.parent.children and parent_hints.container != "body"
    )
    return element.tag == "header" and (parent_hints.in_landmark or has_sibling_text)


def _element_weight(
    element: Element, parent_hints: ElementHints, wraps_page: bool
) -> float:
    tag = element.tag
    if _is_article_header(element, parent_hints):
        return 1
    if tag in BOILERPLATE_TAGS or (tag == "form" and not wraps_page):
        return FURNITURE_WEIGHT
    tag_weight = (
        LANDMARK_WEIGHT if tag in LANDMARK_TAGS and parent_hints.container != tag else 1
    )
    # Inside a landmark, a name such as "entry-header" marks the title and lead, not boilerplate.
    ignored_words = {"header"} if parent_hints.in_landmark else set()
    return (
        tag_weight
        if wraps_page
        else tag_weight * name_weight(tag, element.attributes, ignored_words)
    )


def _class_or_id(element: Element) -> str:
    return element.attributes.get("class") or element.attributes.get("id", "")


def _variant_names(elements: list[Element]) -> dict[Element, str]:
    """Map containers that only add modifiers to a sibling's class ("text last") to that base class.

    A sibling containing the title is a complete article, so its class is not used as a base.
    """
    class_lists = [
        (e, e.attributes.get("class", "").split())
        for e in elements
        if e.tag in CONTAINER_TAGS
    ]
    title_ancestors = _with_ancestors(
        [element for element in elements if element.tag == "h1"]
    )
    base_classes = {
        (e.parent, *names)
        for e, names in class_lists
        if len(names) == 1 and e not in title_ancestors
    }
    return {
        e: names[0]
        for e, names in class_lists
        if title_ancestors and (e.parent, *names[:1]) in base_classes
    }


def _is_subsection(element: Element) -> bool:
    """Check whether a container has a heading and the same class or id as its parent."""
    matches_parent = _class_or_id(element) == _class_or_id(element.parent) != ""
    return matches_parent and not HEADING_TAGS.isdisjoint(element.children)


def _is_record_list(element: Element, parent_hints: ElementHints) -> bool:
    """Check whether a list looks like comments or teasers rather than bullet points in the text."""
    signals = [
        bool(_class_or_id(element)),
        element.paragraphs > 0,
        element.blocks >= 2 * element.list_items,
        element.plain_chars > LONG_ITEM_CHARS * element.blocks,
        parent_hints.container in ("main", "body"),
    ]
    return sum(signals) >= 2


def _propagation_factors(
    element: Element, parent_hints: ElementHints, follows_colon: bool
) -> tuple[float, float]:
    """Return the inward and outward score propagation factors for an element."""
    tag, children = element.tag, element.children
    if parent_hints.in_header and not HEADING_TAGS & {tag, *children}:
        return HIGH, OPEN
    if tag in CONTAINER_TAGS:
        is_style_wrapper = element.wraps in COMMONLY_WRAPPED_TAGS or (
            element.wraps in LIST_TAGS and follows_colon
        )
        if is_style_wrapper or _is_subsection(element):
            return OPEN, OPEN
        return (
            (LOW, FIRM)
            if tag in ("div", "center") and not _class_or_id(element)
            else (HIGH, HIGH)
        )
    if tag in ("td", "th"):
        return OPEN, HIGH
    if (
        tag in LIST_TAGS
        and not follows_colon
        and _is_record_list(element, parent_hints)
    ):
        return FIRM, FIRM
    # Article sections usually have sibling sections or are named after their titles.
    if (
        tag == "section"
        and _class_or_id(element).isalpha()
        and element.parent.children[tag] == 1
    ):
        return FIRM, OPEN
    return OPEN, OPEN


def _with_ancestors(elements: list[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_page_wrappers(elements: list[Element]) -> set[Element]:
    """Find elements containing the title and most of the text. Their names are not penalised."""
    titles = [element for element in elements if element.tag in ("h1", "main")]
    ancestors = _with_ancestors(
        titles or [element for element in elements if element.tag in HEADING_TAGS][:1]
    )
    return {
        element
        for element in ancestors
        if 2 * element.plain_chars > elements[0].plain_chars
    }


def compute_element_hints(outline: Outline) -> dict[Element, ElementHints]:
    """Compute the ``ElementHints`` for every element.

    Elements share a path if their tags and weights match at every level from the root, and their
    names (ignoring modifiers) match at every level that has a propagation boundary.
    """
    hints = {outline[0]: ElementHints()}
    path_ids = {}
    last_text = ""
    elements = list(
        dict.fromkeys(node for node in outline if isinstance(node, Element))
    )
    wrappers = _find_page_wrappers(elements)
    variants = _variant_names(elements)
    for node in outline:
        if not isinstance(node, Element):
            last_text = node.text
        elif node not in hints:
            parent_hints = hints[node.parent]
            weight = _element_weight(node, parent_hints, node in wrappers)
            inward, outward = _propagation_factors(
                node, parent_hints, last_text.endswith((":", "："))
            )
            name = variants.get(node) or _class_or_id(node)
            name = DIGITS_PATTERN.sub("", name) if min(inward, outward) < OPEN else ""
            hints[node] = ElementHints(
                path_ids.setdefault(
                    (parent_hints.path, node.tag, name, weight, inward),
                    len(path_ids) + 1,
                ),
                min(
                    parent_hints.weight * weight, LANDMARK_WEIGHT ** len(LANDMARK_TAGS)
                ),
                inward * (min(weight, 1) if node.tag in LANDMARK_TAGS else weight),
                outward,
                node.tag if node.tag in CONTAINER_TAGS else parent_hints.container,
                parent_hints.in_landmark or node.tag in LANDMARK_TAGS,
                parent_hints.in_header or _is_article_header(node, parent_hints),
                node if node.tag == "article" else parent_hints.article,
            )
    return hints
