"""Extract the main content of a web page by scoring its DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors with
decreasing weight. Each element's total is then discounted by its link density. The article consists of
the top-scoring element plus any siblings that also look like content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytolake.llm.arrays import apply_in_chunks
from cytolake.llm.html_tree import BLOCK_TAGS, HEADINGS, TextBlock, Element, PageParser

# Boilerplate is identified by tag, by ARIA role, or by a keyword in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Words after these are ignored, as they describe a feature or topic, not a role: ``has-sidebar``, ``tag-social``.
MODIFIER_WORDS = frozenset("category has no tag topic with without".split())
# Paragraph-level tags, which are never treated as the article container.
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)

CHARS_PER_POINT = 100
MIN_PARAGRAPH_CHARS = 25
# Weights for propagating a paragraph's score to its container and successive ancestors.
ANCESTOR_SCORE_WEIGHTS = (1, 0.4, 0.25, 0.15, 0.1)
# Score multipliers for elements marked as the article by their tag or, failing that, by their class or id.
TAG_BONUS, NAME_BONUS = 4, 2
# A sibling is included if it reaches this fraction of the top score.
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's ``html`` into ``text``, with its length as ``n_chars``. Does not shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and reader
    comments are removed; the article's own headings are kept. Character references are decoded, whitespace
    and line breaks within a block collapse to a single space, and blocks are separated by a blank line.

    Malformed markup is parsed on a best-effort basis. ``text`` is empty if the HTML is null, empty or has no article.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(html or "") for html in documents.to_pylist()], pa.string()
        )

    extract_udf = F.arrow_udf(
        lambda documents: apply_in_chunks(extract, documents), "string"
    )
    return pages.withColumn("text", extract_udf("html")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def extract_article(html: str) -> str:
    """Return the article text of a single page. See ``extract_main_text`` for the extraction rules."""
    parser = _VisibleTextParser()
    parser.read(html)
    boilerplate = _with_descendants(
        parser.elements, _find_boilerplate(parser.elements, parser.blocks)
    )
    blocks = [block for block in parser.blocks if block.element not in boilerplate]
    tree = _ScoredTree(parser.elements, blocks)
    if not any(tree.scores.values()):
        return ""
    roots = tree.best_with_siblings()
    link_lists = (
        element
        for element in parser.elements
        if tree.is_link_list(element) and element not in roots
    )
    content_elements = _with_descendants(parser.elements, roots, unless=set(link_lists))
    return "\n\n".join(
        block.text for block in blocks if block.element in content_elements
    )


class _VisibleTextParser(PageParser):
    def hides(self, element: Element) -> bool:
        attributes = element.attributes
        return super().hides(element) or bool(
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or (
                "style" in attributes
                and re.search(
                    r"display: *none|visibility: *hidden", attributes["style"] or ""
                )
            )
            or (
                element.tag not in BLOCK_TAGS
                and _attribute_words(element) & BOILERPLATE_WORDS - COMMENT_WORDS
            )
        )


class _ScoredTree:
    def __init__(self, elements: Sequence[Element], blocks: Sequence[TextBlock]):
        self._elements = elements
        self._chars = _subtree_sums(
            elements, ((block.element, len(block.text)) for block in blocks)
        )
        self._link_chars = _subtree_sums(
            elements, ((block.element, block.link_chars) for block in blocks)
        )
        raw_scores: Counter[Element] = Counter()
        for block in blocks:
            length = len(block.text)
            block_score = (
                min(1, length / MIN_PARAGRAPH_CHARS)
                + block.text.count(",")
                + length / CHARS_PER_POINT
            )
            ancestor = block.element
            while ancestor.tag in PARAGRAPH_TAGS:
                ancestor = ancestor.parent
            for weight in ANCESTOR_SCORE_WEIGHTS:
                raw_scores[ancestor] += (
                    weight * block_score * (1 - block.link_chars / length)
                )
                if not (ancestor := ancestor.parent):
                    break
        self.scores = Counter(
            {
                element: self._score(element, raw_score)
                for element, raw_score in raw_scores.items()
            }
        )

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / (self._chars[element] or 1)

    def _score(self, element: Element, raw_score: float) -> float:
        score = raw_score * (1 - self._link_density(element))
        if element.tag in ARTICLE_TAGS:
            return score * TAG_BONUS
        return (
            score * NAME_BONUS if _attribute_words(element) & ARTICLE_WORDS else score
        )

    def is_link_list(self, element: Element) -> bool:
        is_container = element.tag in ("div", "section", "table", "ul", "ol", "dl")
        return is_container and self._link_density(element) > MAX_LINK_DENSITY

    def best_with_siblings(self) -> set[Element]:
        """Return the top-scoring element and its content siblings.

        An enclosing ``<article>`` replaces that element. An ``<article>`` or ``<main>`` is returned without siblings.
        """
        best = max(self.scores, key=self.scores.get)
        min_sibling_score = SIBLING_SCORE_RATIO * self.scores[best]
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        best = ancestor or best
        while (
            best.tag not in ARTICLE_TAGS
            and best.parent
            and self._chars[best.parent] == self._chars[best]
        ):
            best = best.parent
        if best.tag in ARTICLE_TAGS or not best.parent:
            return {best}

        subtree_max = self.scores.copy()
        for element in reversed(self._elements[1:]):
            subtree_max[element.parent] = max(
                subtree_max[element.parent], subtree_max[element]
            )
        siblings = (
            element for element in self._elements if element.parent is best.parent
        )
        return {
            best,
            *(
                element
                for element in siblings
                if subtree_max[element] >= min_sibling_score or self._is_prose(element)
            ),
        }

    def _is_prose(self, element: Element) -> bool:
        long_enough = (
            element.tag in HEADINGS or self._chars[element] >= MIN_PARAGRAPH_CHARS
        )
        return (
            element.tag in PARAGRAPH_TAGS
            and long_enough
            and self._link_density(element) < MAX_LINK_DENSITY / 2
        )


def _find_boilerplate(
    elements: Sequence[Element], blocks: Sequence[TextBlock]
) -> set[Element]:
    """Return the elements whose markup identifies them as boilerplate.

    Some layouts put a boilerplate class on the page wrapper (``sidebar-left``) or wrap the page in a form.
    Such an element is therefore kept if it contains most of the non-link text and the article's landmarks.
    """
    non_link_chars = _subtree_sums(
        elements,
        ((block.element, len(block.text) - block.link_chars) for block in blocks),
    )
    title_counts = _subtree_sums(
        elements,
        ((element, 1) for element in elements if element.tag in ("h1", "main")),
    )
    article_counts = _subtree_sums(
        elements, ((element, 1) for element in elements if element.tag == "article")
    )
    in_article = _with_descendants(
        elements, {element for element in elements if element.tag in ARTICLE_TAGS}
    )

    def is_boilerplate(element: Element) -> bool:
        keywords = _attribute_words(element) & BOILERPLATE_WORDS
        if (
            element.parent in in_article
            and title_counts[element]
            and keywords | {element.tag} <= {"header", "div"}
        ):
            return False
        if (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        ):
            return True
        if element.tag in ("html", "body", "main") or not (
            keywords or element.tag == "form"
        ):
            return False
        has_landmarks = title_counts[element] or (
            article_counts[element] and not keywords & COMMENT_WORDS
        )
        return not (
            has_landmarks and 2 * non_link_chars[element] > non_link_chars[elements[0]]
        )

    return set(filter(is_boilerplate, elements)) | _find_reader_comments(
        elements, blocks, title_counts
    )


def _find_reader_comments(
    elements: Sequence[Element],
    blocks: Sequence[TextBlock],
    title_counts: Counter[Element],
) -> set[Element]:
    """Return untitled articles nested in an article with its own paragraphs, the HTML convention for comments."""
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    paragraphs = (
        block
        for block in blocks
        if block.element.tag == "p" and len(block.text) >= MIN_PARAGRAPH_CHARS
    )
    paragraph_counts = Counter(nearest_article[block.element] for block in paragraphs)
    nested_articles = (
        element
        for element in elements
        if element.tag == "article" and nearest_article[element.parent]
    )
    return {
        element
        for element in nested_articles
        if paragraph_counts[nearest_article[element.parent]] > 1
        and not title_counts[element]
    }


def _attribute_words(element: Element) -> set[str]:
    """Tokenize an element's ``class``, ``id`` and ``itemprop`` on punctuation, digits and camelCase boundaries."""
    result = set()
    for attribute in ("class", "id", "itemprop"):
        for name in (element.attributes.get(attribute) or "").split():
            words = map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name))
            result.update(takewhile(lambda word: word not in MODIFIER_WORDS, words))
    return result


def _subtree_sums(
    elements: Sequence[Element], values: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    sums: Counter[Element] = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _with_descendants(
    elements: Sequence[Element], roots: set[Element], unless: Iterable[Element] = ()
) -> set[Element]:
    """Return ``roots`` and their descendants, excluding the subtrees rooted at the elements in ``unless``."""
    result = set(roots)
    for element in elements:
        if element.parent in result and element not in unless:
            result.add(element)
    return result
