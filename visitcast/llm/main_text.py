"""Main text extraction for a single page, given the subtrees that recur on its host.

Frequency counts detect a site's repeated boilerplate. They miss content that varies per page, such as reader
comments and rotating ads, and detect nothing on single-page hosts. Those cases rely on the page's own markup.
"""

import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

from visitcast.llm.html_tree import PHRASING_TAGS, Element, Page

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header menu nav noscript object select svg template "
    "video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Tags that hold prose. Articles quote each other, so inside an article these may recur without being boilerplate.
PROSE_TAGS = PHRASING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()
)

# Text in these tags counts toward the enclosing container. Excludes td, which may be a whole layout column.
_NON_CONTAINER_TAGS = PROSE_TAGS - {"td"}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names such as has-sidebar or tag-cookies describe an element's state or topic, not its role.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RECURRING_WEIGHT = 0.1


class SiteTemplate(NamedTuple):
    """Hashes of subtrees found on many of a host's pages (``recurring``) and the subset on most (``site_wide``)."""

    recurring: frozenset[int] = frozenset()
    site_wide: frozenset[int] = frozenset()


def main_text(page: Page, template: SiteTemplate) -> str:
    """Remove template subtrees and elements marked as boilerplate, then join the remaining blocks with one space.

    Outside the article body, all recurring subtrees are removed. Inside it, only site-wide subtrees are, and prose
    only if repeats make up at most half the body. This preserves an article that a host serves under many URLs.
    """
    article = _find_semantic_article(page)
    root = article or page.elements[0]
    body = (
        article
        if article and article.tag == "article"
        else _find_densest_container(page, root, template)
    )
    site_wide_elements = _find_outermost(
        page, body, lambda element: element.hash in template.site_wide
    )
    is_duplicate = 2 * sum(element.size for element in site_wide_elements) > body.size
    wrapper_signatures = (
        {}
        if article
        else {
            node.parent: _element_signature(node)
            for node in page.elements
            if _contains(node, body)
        }
    )

    def is_template(element: Element) -> bool:
        if _contains(body, element):
            is_removable = 2 * element.size < body.size and not (
                is_duplicate and element.tag in PROSE_TAGS
            )
            return (
                element.hash in template.site_wide
                and element.tag not in PHRASING_TAGS
                and is_removable
            )
        if element.has_headline:
            return element.hash in template.site_wide and not is_duplicate
        return element.hash in template.recurring

    def is_peripheral(element: Element) -> bool:
        """Check whether a block outside the body is mostly links or differs in signature from the body's wrapper."""
        if (
            _contains(body, element)
            or element.has_headline
            or element.tag in PHRASING_TAGS
        ):
            return False
        is_mismatch = element.parent in wrapper_signatures and wrapper_signatures[
            element.parent
        ] != _element_signature(element)
        return 2 * element.link_size > element.size or (
            is_mismatch and element.tag not in _NON_CONTAINER_TAGS
        )

    def should_remove(element: Element) -> bool:
        if _contains(element, body):
            return False
        in_header = element.parent.tag == "header" and not _contains(
            element.parent, body
        )
        is_marked_boilerplate = (in_header or _is_boilerplate(element)) and not (
            article and element.has_headline
        )
        return is_template(element) or is_marked_boilerplate or is_peripheral(element)

    fragments, position = [], root.start
    for element in _find_outermost(page, root, should_remove):
        fragments += page.texts[position : element.start]
        position = element.end
    return " ".join("".join(fragments + page.texts[position : root.end]).split())


def _contains(outer: Element, inner: Element) -> bool:
    return outer.number <= inner.number <= outer.last


def _find_outermost(
    page: Page, root: Element, predicate: Callable[[Element], bool]
) -> Iterator[Element]:
    """Yield descendants that contain text and match ``predicate``, skipping those nested in another match."""
    index = root.number + 1
    while index <= root.last:
        element = page.elements[index]
        if element.size and predicate(element):
            yield element
            index = element.last
        index += 1


def _parse_attributes(element: Element) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(element.attributes)
    }


def _element_signature(element: Element) -> tuple[str, str | None, str]:
    attrs = _parse_attributes(element)
    return element.tag, attrs.get("class"), attrs.get("id", "").rstrip(string.digits)


def _is_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS:
        return True
    if not element.attributes or element.tag in ("html", "body"):
        return False
    attrs = _parse_attributes(element)
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return True
    # Ignore heading ids: they are usually slugs of the heading text and can contain any word.
    attr_names = (
        ("class", "role")
        if re.fullmatch(r"h\d", element.tag)
        else ("class", "role", "id")
    )
    attr_text = _MODIFIER_CLASS.sub(
        "", " ".join(attrs.get(name, "") for name in attr_names)
    )
    return not BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, _NAME_WORD.findall(attr_text))
    )


def _find_semantic_article(page: Page) -> Element | None:
    """Return the largest ``article`` outside boilerplate, preferring those with a headline; fall back to ``main``."""

    def is_main(element: Element) -> bool:
        return element.tag == "main" or (
            "main" in element.attributes
            and _parse_attributes(element).get("role") == "main"
        )

    def stops_traversal(element: Element) -> bool:
        return element.tag == "article" or (
            _is_boilerplate(element) and not element.has_headline
        )

    main = next(filter(is_main, page.elements), None)
    candidates = _find_outermost(page, main or page.elements[0], stops_traversal)
    articles = [
        node
        for node in candidates
        if node.tag == "article" and (node.has_headline or not _is_boilerplate(node))
    ]
    return max(articles, key=lambda node: (node.has_headline, node.size), default=main)


def _find_densest_container(
    page: Page, root: Element, template: SiteTemplate
) -> Element:
    """Return the container that directly holds the most prose, ignoring links and down-weighting recurring text."""
    scores: Counter[Element] = Counter({root: root.size - root.link_size})
    attribution = {root: (root, 1.0)}
    for element in page.elements[root.number + 1 : root.last + 1]:
        container, weight = attribution[element.parent]
        size = element.size - element.link_size if weight else 0
        scores[container] -= weight * size
        # Some frameworks wrap the whole page in a single form element.
        wraps_page = element.tag == "form" and element.has_headline
        if element.tag == "a" or (_is_boilerplate(element) and not wraps_page):
            weight = 0.0
        elif element.hash in template.recurring:
            weight = min(
                weight, _RECURRING_WEIGHT ** (1 + (element.hash in template.site_wide))
            )
        attribution[element] = (
            container if element.tag in _NON_CONTAINER_TAGS else element
        ), weight
        scores[attribution[element][0]] += weight * size
    return max(scores, key=scores.get)
