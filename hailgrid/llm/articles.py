"""Heuristics for extracting the article from a single page, given the site's template."""

import re
from collections import Counter
from collections.abc import Container, Iterable, Iterator
from itertools import takewhile

from hailgrid.llm.html_tree import HEADINGS, Element

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog fieldset footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads adsbygoogle adslot alert complementary contentinfo dialog foot gdpr modal navbar
    navigation overlay pager search share sharing side signup social toolbar topbar""".split()
)
# These also match as substrings of longer words.
_BOILERPLATE_PATTERN = re.compile(
    "advert|banner|breadcrumb|consent|cookie|copyright|footer|masthead|menu|nav$|newsletter|notice"
    "|pagination|popup|promo|recommend|related|sidebar|sponsor|subscribe|widget"
)
_COMMENT_SECTION_PATTERN = re.compile(
    "comment(?!ary)|comentario|kommentar|discussion|disqus|feedback|repl(?:y|ies)|respon(?:d|ses)",
    re.IGNORECASE,
)
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th tr".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MENU_LINK_DENSITY = 0.6


def find_prose_elements(elements: list[Element]) -> set[Element]:
    """Find unnamed prose elements, and leaves that share their tag and names with a sibling."""
    sibling_counts = Counter(
        (element.parent, element.tag, element.names) for element in elements
    )
    return {
        element
        for element in elements
        if (element.tag in _PROSE_TAGS and not element.names)
        or (
            sibling_counts[element.parent, element.tag, element.names] > 1
            and not element.children()
        )
    }


def extract_article_text(elements: list[Element], template: Container[int] = ()) -> str:
    """Return the article text, one block per line, skipping subtrees with a digest in `template`.

    Ads and comments vary between pages, so they are detected by their markup instead.
    """
    root = elements[0]
    wrappers = _find_article_wrappers(elements)
    # Non-link character count of each retained element.
    weights = {root: root.size - root.linked}
    removed_chars: Counter[Element] = Counter()
    article_elements = set()
    for element in elements[1:]:
        if element.parent not in weights:
            continue
        if element.tag in ("article", "main") or element.parent in article_elements:
            article_elements.add(element)
        is_boilerplate = element not in wrappers and _is_boilerplate(
            element, element in article_elements
        )
        if is_boilerplate or element.digest in template:
            removed_chars[element.parent] += element.size - element.linked
        else:
            weights[element] = element.size - element.linked
    for element in reversed(weights):
        weights[element] -= removed_chars[element]
        removed_chars[element.parent] += removed_chars[element]

    blocks = []
    stack = [_find_article_container(weights)]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks.append(node)
        elif node in weights:
            stack.extend(reversed(node.content))
    return "\n".join(blocks)


def _name_tokens(element: Element) -> set[str]:
    return {word.lower() for word in _WORD_PATTERN.findall(element.names)}


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        visited.update(
            list(
                takewhile(
                    lambda node: node not in visited, _iter_self_and_ancestors(element)
                )
            )
        )
    return visited


def _is_main(element: Element) -> bool:
    return element.tag == "main" or "main" in element.names.split()


def _find_article_wrappers(elements: list[Element]) -> set[Element]:
    """Find elements that wrap the article regardless of their markup, such as a page-wide form."""
    title_paths = _with_ancestors(
        element for element in elements if element.tag in ("h1", "main")
    )
    comment_elements, content_size = set(), elements[0].size - elements[0].linked
    for element in elements:
        if element.parent in comment_elements:
            comment_elements.add(element)
        elif element not in title_paths and _COMMENT_SECTION_PATTERN.search(
            element.names
        ):
            comment_elements.add(element)
            content_size -= element.size - element.linked

    def is_wrapper(element: Element) -> bool:
        has_most_text = 2 * (element.size - element.linked) > content_size
        signals = element in title_paths, element.tag == "article", has_most_text
        return element.tag in ("main", "body", "html") or sum(signals) >= 2

    return _with_ancestors(
        x for x in elements if x not in comment_elements and is_wrapper(x)
    )


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS or "hidden" in element.names.split():
        return True
    words = _name_tokens(element) if element.names else set()
    keyword_match = words & _BOILERPLATE_WORDS or any(
        map(_BOILERPLATE_PATTERN.search, words)
    )
    if keyword_match or _COMMENT_SECTION_PATTERN.search(element.names):
        return element.tag != "h1"
    if element.tag == "header" or "header" in words:
        return not (in_article or words & {"article", "entry", "post", "story"})
    if element.tag in HEADINGS or (in_article and element.tag in _PROSE_TAGS):
        return False
    # High link density indicates a menu, unless a p, h1 or article child has no links.
    return element.linked > _MENU_LINK_DENSITY * element.size and not any(
        child.tag in ("p", "h1", "article") and not child.linked
        for child in element.children()
    )


def _find_article_container(weights: dict[Element, int]) -> Element:
    """Find the `<article>` element, or else the title's nearest ancestor with enough text."""
    root = next(iter(weights))
    titles = [element for element in weights if element.tag == "h1"]
    title = max(titles, key=lambda element: weights[element.parent], default=None)
    title_path = set(_iter_self_and_ancestors(title))
    articles = [
        element for element in weights if element.tag == "article" and weights[element]
    ]
    article = max(articles, key=lambda x: (x in title_path, weights[x]), default=None)
    if article and (
        not title or article in title_path or 2 * weights[article] >= weights[root]
    ):
        return article

    main = max(filter(_is_main, weights), key=weights.get, default=root)
    if not weights[main]:
        main = root
    paragraph_weights: Counter[Element] = Counter()
    for element, weight in weights.items():
        if element.tag == "p":
            paragraph_weights[element.parent] += weight
    if main in title_path:
        start, title_weight = title.parent, weights[title]
    elif main is root and paragraph_weights:
        start = max(paragraph_weights, key=paragraph_weights.get)
        title_weight = 0
    else:
        return main

    body_weight = weights[main] - title_weight
    for element in takewhile(
        lambda node: node not in (main, root), _iter_self_and_ancestors(start)
    ):
        # Paragraphs next to the title get a lower threshold: they need not be most of the text.
        adjacent_weight = paragraph_weights[element] if title_weight else 0
        has_enough_text = (
            max(2 * (weights[element] - title_weight), 4 * adjacent_weight)
            > body_weight
        )
        if has_enough_text and not _continues_in_sibling(
            element, weights, paragraph_weights
        ):
            return element
    return main


def _continues_in_sibling(
    element: Element, weights: dict[Element, int], paragraph_weights: Counter
) -> bool:
    """Check whether the text continues in a sibling paragraph, subheading or matching section."""
    signature = element.tag, element.names
    return any(
        sibling.tag in ("p", "h2")
        or ((sibling.tag, sibling.names) == signature and paragraph_weights[sibling])
        for sibling in element.parent.children()
        if sibling is not element and weights.get(sibling)
    )
