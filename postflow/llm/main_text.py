"""Extract the main text of a web page by scoring its DOM tree.

Boilerplate is removed first. Each remaining paragraph is scored by its length and comma count, and the score is
propagated to its ancestors with decreasing weights. Container scores are then discounted by link density. The
top-scoring container is kept, along with any siblings that score well or look like prose.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import BatchResult, map_texts
from postflow.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_page,
)

# Tags, and words in a class, id or role, that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Stems that mark boilerplate even inside a compound word, such as "commentlist" or "rightsidebar".
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comment(?!ar[yi]|ator)|footer|navbar|newsletter|sidebar"
)
_CONTENT_TAGS = frozenset(("article", "main"))
_CONTENT_WORDS = frozenset("article body content entry main post story".split())
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "tag-social" or "has-sidebar" describe an element's topic or surrounding layout, not its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|topic|with|without)[-_][\w-]+"
)

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_WEIGHT = 1.5
_CONTENT_BONUS = 5
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.5


class _Paragraph(NamedTuple):
    owner: Element
    text: str
    n_linked: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the article's ``text`` and ``n_chars``, overwriting those columns if present.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. A null, empty or boilerplate-only page yields an empty string. Each input row produces exactly one
    output row, regardless of its other columns. Score ties go to the first container. No shuffle is required.
    """
    html_df = pages.drop("text", "n_chars").withColumnRenamed("html", "text")
    return map_texts(html_df, _extract_articles, "text string").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_article(html: str) -> str:
    """Return the main text of a single HTML page."""
    elements, blocks = parse_page(html)
    paragraphs = _build_paragraphs(blocks, _find_boilerplate(elements, blocks))
    n_chars = _subtree_sums(
        elements, [(paragraph.owner, len(paragraph.text)) for paragraph in paragraphs]
    )
    n_link_chars = _subtree_sums(
        elements, [(paragraph.owner, paragraph.n_linked) for paragraph in paragraphs]
    )
    link_density = {
        element: n_link_chars[element] / n_chars[element]
        for element in elements
        if n_chars[element]
    }
    scores = {
        element: score * (1 - link_density[element])
        for element, score in _score_containers(paragraphs).items()
    }
    if not any(scores.values()):
        return ""
    selected = _expand_top_candidate(
        max(scores, key=scores.get), scores, n_chars, link_density
    )
    for element, density in link_density.items():
        if element.parent in selected and (
            element.tag in PARAGRAPH_TAGS or density <= _MENU_LINK_DENSITY
        ):
            selected.add(element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.owner in selected
    )


def _extract_articles(pages: pa.Array) -> BatchResult:
    return None, [[extract_article(html) for html in pages.to_pylist()]]


def _find_boilerplate(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return the elements marked as boilerplate, along with their descendants.

    Markers are ignored on an article's own header or discussion, and on a wrapper such as a page-wide form that
    contains most of the page along with its main element, its headline or its only article.
    """
    n_chars = _subtree_sums(
        elements,
        [(parent, len(text.strip())) for _, nodes in blocks for text, parent in nodes],
    )
    n_prose = _subtree_sums(
        elements,
        [(block.owner, 1) for block in blocks if block.owner.tag not in HEADING_TAGS],
    )
    n_main, n_headlines, n_articles = (
        _subtree_sums(
            elements, [(element, 1) for element in elements if element.tag in tags]
        )
        for tags in (("body", "main"), ("h1",), ("article",))
    )
    root = elements[0]

    def is_page_wrapper(element: Element) -> bool:
        has_sole_article = n_articles[element] == n_articles[root] == 1
        if element.tag == "form":
            has_content = (
                n_headlines[element]
                or has_sole_article
                or n_chars[element] == n_chars[root]
                and n_prose[element] > 1
            )
        elif element.tag in _BOILERPLATE_TAGS:
            has_content = n_headlines[element] and has_sole_article
        else:
            has_content = (
                n_headlines[element]
                or has_sole_article
                and _words(element) & _CONTENT_WORDS
            )
        return bool(
            (has_content or n_main[element])
            and n_prose[element]
            and 2 * n_chars[element] > n_chars[root]
        )

    boilerplate, in_article = set(), set()
    for element in elements:
        markers = _get_boilerplate_markers(element)
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
            markers -= (
                {"discussion", "header"} if n_headlines[element] else {"discussion"}
            )
        if element.parent in boilerplate or markers and not is_page_wrapper(element):
            boilerplate.add(element)
    return boilerplate


def _get_boilerplate_markers(element: Element) -> set[str]:
    markers = {
        word
        for word in _words(element)
        if word in _BOILERPLATE_WORDS or _BOILERPLATE_STEM.search(word)
    }
    return markers | {element.tag} & _BOILERPLATE_TAGS


def _build_paragraphs(
    blocks: list[Block], boilerplate: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    for owner, nodes in blocks:
        nodes = [
            (string, parent) for string, parent in nodes if parent not in boilerplate
        ]
        if text := _normalize_whitespace("".join(string for string, _ in nodes)):
            link_text = _normalize_whitespace(
                " ".join(string for string, parent in nodes if parent.linked)
            )
            paragraphs.append(_Paragraph(owner, text, min(len(link_text), len(text))))
    return paragraphs


def _score_containers(paragraphs: list[_Paragraph]) -> dict[Element, float]:
    """Score each container from its descendant paragraphs. Text directly inside a container counts toward its score."""
    scores: Counter[Element] = Counter()
    for owner, text, _ in paragraphs:
        score = (
            min(len(text) / 25, 1)
            + min(len(text) / 100, 3)
            + text.count(",")
            + text.count("，")
        )
        container = owner.parent.block if owner.tag in PARAGRAPH_TAGS else owner
        for weight in _ANCESTOR_WEIGHTS:
            scores[container] += score * weight
            if container.parent is None:
                break
            container = container.parent.block
    for element in scores:
        if element.tag in _CONTENT_TAGS or _words(element) & _CONTENT_WORDS:
            scores[element] = scores[element] * _CONTENT_WEIGHT + _CONTENT_BONUS
    return scores


def _expand_top_candidate(
    top_candidate: Element,
    scores: dict[Element, float],
    n_chars: Counter[Element],
    link_density: dict[Element, float],
) -> set[Element]:
    """Expand the top candidate to its enclosing article, wrappers that add no text, and qualifying siblings."""
    min_sibling_score = _SIBLING_SCORE_RATIO * scores[top_candidate]
    ancestor = top_candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    containers = [ancestor or top_candidate]
    while (parent := containers[-1].parent) and n_chars[parent] == n_chars[
        containers[0]
    ]:
        containers.append(parent)
    max_scores = Counter(scores)
    for element in reversed(link_density):
        max_scores[element.parent] = max(
            max_scores[element.parent], max_scores[element]
        )
    siblings = (element for element in link_density if element.parent is parent)
    return set(containers) | {
        sibling
        for sibling in siblings
        if max_scores[sibling] >= min_sibling_score
        or sibling.tag in PARAGRAPH_TAGS
        and link_density[sibling] < _PROSE_LINK_DENSITY
    }


def _subtree_sums(
    elements: list[Element], amounts: list[tuple[Element, int]]
) -> Counter[Element]:
    sums: Counter[Element] = Counter()
    for element, amount in amounts:
        sums[element] = sums.get(element, 0) + amount
    for element in reversed(elements):
        if element.parent and element in sums:
            sums[element.parent] = sums.get(element.parent, 0) + sums[element]
    return sums


def _words(element: Element) -> set[str]:
    if not element.names:
        return set()
    return {
        word.lower()
        for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", element.names))
    }


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
