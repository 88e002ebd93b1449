"""Prune boilerplate subtrees from a page's DOM while preserving its main content."""

import re
from collections import Counter
from collections.abc import Callable, Collection
from itertools import takewhile

from rosterlake.llm.dom import (
    HEADING_TAGS,
    LANDMARK_TAGS,
    RUNNING_TEXT_TAGS,
    Block,
    Element,
    Page,
)

# Weight of text in unimportant subtrees when scoring candidates for the article body.
UNIMPORTANT_WEIGHT = 0.01
MENU_LINK_DENSITY = 2 / 3

DIGITS_PATTERN = re.compile("[0-9]+")


def extract_page_text(
    page: Page, unimportant: Collection[Element], important: Collection[Element] = ()
) -> str:
    """Return the page's text blocks, one per line, excluding ``unimportant`` subtrees and marked boilerplate.

    The element with the most importance-weighted text is the article body; it and its ancestors are never pruned.
    Unimportant text within the article is removed unless the site repeats the whole article. Outside an ``article`` or
    ``main`` element, ``important`` subtrees are retained. Of those in neither collection, only sibling articles and a
    preceding headline with its lead are retained. Link lists outside the article are treated as menus.
    """
    root = page.elements[0]
    char_counts = _sum_by_subtree(page, lambda block: len(block.text))
    link_char_counts = _sum_by_subtree(page, lambda block: block.link_chars)
    boilerplate = _find_boilerplate(page, char_counts)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if not blocks:
        return ""
    body = _find_article_body(
        page, blocks, _select_subtrees(page, unimportant.__contains__)
    )
    body_path = list(body.and_ancestors())
    scope = next(
        (
            element
            for tag in ("article", "main")
            for element in reversed(body_path)
            if element.tag == tag
        ),
        root,
    )
    article = _select_subtrees(
        page, lambda element: element is (body if scope is root else scope)
    )
    protected = set(body_path)

    def should_prune(element: Element) -> bool:
        is_menu = link_char_counts[element] > MENU_LINK_DENSITY * char_counts[element]
        if element in protected:
            return False
        if element in article:
            return element in unimportant and (is_menu or bool(element.names))
        return element in unimportant or is_menu

    page_specific = (
        block.element
        for block in blocks
        if block.element in article and block.element not in unimportant
    )
    has_unique_text = any(
        element.tag not in HEADING_TAGS and _is_in_text_flow(element, body)
        for element in page_specific
    )

    def is_template_text(block: Block) -> bool:
        # Without an article or main element the style tree ignores numbers, so text with digits may be a false duplicate.
        may_differ = scope is root and DIGITS_PATTERN.search(block.text) is not None
        return (
            has_unique_text
            and block.element in unimportant
            and block.element not in protected
            and not may_differ
        )

    content_elements = _select_content_elements(
        page, blocks, scope, important
    ) - _select_subtrees(page, should_prune)
    return "\n".join(
        block.text
        for block in blocks
        if block.element in content_elements and not is_template_text(block)
    )


def find_semantic_content(page: Page) -> set[Element]:
    """Return the ``article`` and ``main`` elements and all their descendants."""
    return _select_subtrees(page, lambda element: element.tag in ("article", "main"))


def _select_content_elements(
    page: Page, blocks: list[Block], scope: Element, important: Collection[Element]
) -> set[Element]:
    """Return the subtree of ``scope`` and its related content.

    Ancestors of ``scope`` derive their importance from it, so their other descendants do not inherit that importance.
    """
    scope_path = set(scope.and_ancestors())
    scope_subtree = _select_subtrees(page, lambda element: element is scope)

    def is_related_content(element: Element) -> bool:
        is_sibling = element.tag == "article" and element.parent is scope.parent
        return is_sibling or (element in important and element not in scope_path)

    preceding = list(
        takewhile(
            lambda element: element not in scope_subtree,
            (block.element for block in blocks),
        )
    )
    headline_index = max(
        (index for index, element in enumerate(preceding) if element.tag == "h1"),
        default=len(preceding),
    )
    headline_and_lead = (
        ()
        if any(element.tag == "h1" for element in scope_subtree)
        else preceding[headline_index:]
    )
    return scope_subtree.union(
        _select_subtrees(page, is_related_content),
        headline_and_lead,
        filter(important.__contains__, scope_path),
    )


def _is_in_text_flow(element: Element, container: Element) -> bool:
    """Return whether ``element`` is ``container`` itself or part of its running text."""
    return (
        next(
            node
            for node in element.and_ancestors()
            if node.tag not in RUNNING_TEXT_TAGS
        )
        is container
    )


def _find_boilerplate(page: Page, char_counts: Counter) -> set[Element]:
    """Return subtrees marked as boilerplate, except content wrappers such as a ``form`` or ``has-sidebar`` layout."""
    main_ancestors, headline_ancestors = (
        _find_ancestors(page, tag) for tag in ("main", "h1")
    )
    article_ancestors = _find_ancestors(page, "article")

    def is_wrapper(element: Element) -> bool:
        has_body_text = (
            element in article_ancestors
            or 2 * char_counts[element] > char_counts[page.elements[0]]
        )
        has_content = element in main_ancestors or (
            element in headline_ancestors and has_body_text
        )
        return has_content and element.tag not in (*LANDMARK_TAGS, "header")

    return _select_subtrees(
        page, lambda element: element.is_furniture and not is_wrapper(element)
    )


def _find_article_body(
    page: Page, blocks: list[Block], unimportant: set[Element]
) -> Element:
    for tag in ("article", "main"):
        semantic_elements = _select_subtrees(
            page, lambda element, tag=tag: element.tag == tag
        )
        blocks = [
            block for block in blocks if block.element in semantic_elements
        ] or blocks
    containers, weights = {}, Counter()
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in RUNNING_TEXT_TAGS else element
        )
    for element, text, link_chars in blocks:
        weights[containers[element]] += (len(text) - link_chars) * (
            UNIMPORTANT_WEIGHT if element in unimportant else 1
        )
    return max(weights, key=weights.get)


def _select_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    selected = set()
    for element in page.elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected


def _find_ancestors(page: Page, tag: str) -> set[Element]:
    ancestors = set()
    for element in reversed(page.elements):
        if element.tag == tag or element in ancestors:
            ancestors.add(element.parent)
    return ancestors


def _sum_by_subtree(page: Page, metric: Callable[[Block], int]) -> Counter:
    """Sum a per-block metric over each element's subtree."""
    sums = Counter()
    for block in page.blocks:
        sums[block.element] += metric(block)
    for element in reversed(page.elements):
        sums[element.parent] += sums[element]
    return sums
