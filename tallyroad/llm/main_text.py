"""Extract the main text of web pages by two-pass block classification (based on Pomikálek's jusText, 2011).

The first pass classifies each block by its length, link density and stop-word density. The second
resolves undecided blocks from their nearest classified neighbours. Because notices and comments look
like prose, blocks are first filtered by markup: elements marked as navigation, adverts, comments and
similar boilerplate are removed, as is everything outside the article, if one is detected.
"""

import re
import string
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyroad.llm import corpus
from tallyroad.llm.arrays import python_values
from tallyroad.llm.html_blocks import HEADING_TAGS, Block, Element, parse_page
from tallyroad.llm.tasks import map_column_slices
from tallyroad.llm.words import STOP_WORDS

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr
    login masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popup promo
    recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar trending widget""".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes the content and does not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
# Matches comment section headings in English, German, French and Spanish.
_COMMENTS_TITLE = re.compile(
    r"[\W\d]*+(?:readers?'? )?(?:comments?|responses|replies|(?:leser)?kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

Verdict = Enum("Verdict", "GOOD NEAR_GOOD UNDECIDED BAD")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. For other languages, pass lowercase ``stop_words``."""

    short_chars: int = 70
    long_chars: int = 160
    max_link_density: float = 0.5
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> Verdict:
        """Classify a block independently of its neighbours.

        Inside an article, low stop-word density may just indicate a table or another language.
        """
        if in_article and block.element.tag == "h1":
            return Verdict.GOOD
        if block.link_density > self.max_link_density:
            return Verdict.BAD
        if len(block.text) < self.short_chars:
            return Verdict.UNDECIDED
        words = block.text.lower().split()
        stop_density = sum(
            [word.strip(string.punctuation) in self.stop_words for word in words]
        ) / len(words)
        if stop_density < self.low_stop_density:
            return Verdict.NEAR_GOOD if in_article else Verdict.BAD
        is_prose = (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_chars
        )
        return Verdict.GOOD if is_prose else Verdict.NEAR_GOOD


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text``, overwriting any existing ``text`` column.

    The text contains the retained blocks in document order, one per line, with character references
    decoded and whitespace collapsed. It is empty if the page is null or has no main content. Malformed
    markup is parsed on a best-effort basis. All rows and other columns are preserved, with no shuffle.
    """
    text = map_column_slices(
        corpus.sanitize_text("html"),
        partial(_extract_text_batch, rules=rules),
        "string",
    )
    return pages.withColumn("text", text).drop("html")


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single HTML page."""
    blocks, elements = parse_page(page)
    for element in elements:
        # Heading text is often wrapped in a link or a span, so assign the block to the heading itself.
        if element.tag in HEADING_TAGS and element.end == element.start + 1:
            blocks[element.start].element = element
    content_mask = _non_boilerplate_mask(blocks, elements, rules)
    article = _find_article_elements(blocks, elements, content_mask, rules)
    if article:
        blocks = [
            blocks[idx]
            for fragment in article
            for idx in range(fragment.start, fragment.end)
            if content_mask[idx]
        ]
    else:
        blocks = [
            block for block, is_content in zip(blocks, content_mask) if is_content
        ]
    labels = [rules.classify(block, bool(article)) for block in blocks]
    return "\n".join(
        block.text
        for block, is_good in zip(
            blocks, _classify_by_context(blocks, labels, bool(article))
        )
        if is_good
    )


def _extract_text_batch(pages: pa.Array, rules: BlockRules) -> pa.Array:
    return pa.array(
        [extract_page_text(page, rules) for page in python_values(pages)], pa.string()
    )


def _classify_by_context(
    blocks: list[Block], labels: list[Verdict], in_article: bool
) -> list[bool]:
    """Run the second pass and return a mask of the blocks to keep.

    Article boundaries count as good neighbours; page boundaries count as bad ones.
    """
    if Verdict.GOOD not in labels:
        labels = [
            Verdict.GOOD if label is Verdict.NEAR_GOOD else label for label in labels
        ]
    decided_indices = [
        idx if label in (Verdict.GOOD, Verdict.BAD) else None
        for idx, label in enumerate(labels)
    ]

    def forward_fill(indices: list[int | None]) -> list[int | None]:
        return list(
            accumulate(indices, lambda last_idx, idx: last_idx if idx is None else idx)
        )

    def is_good(idx: int | None) -> bool:
        return in_article if idx is None else labels[idx] is Verdict.GOOD

    def should_keep(idx: int, prev_idx: int | None, next_idx: int | None) -> bool:
        if labels[idx] is Verdict.NEAR_GOOD:
            return in_article or is_good(prev_idx) or is_good(next_idx)
        if (
            is_good(prev_idx) == is_good(next_idx)
            or blocks[idx].element.tag in HEADING_TAGS
        ):
            return is_good(next_idx)
        # Between a good and a bad neighbour, keep the block if it shares the good one's tag and parent.
        good_idx = prev_idx if is_good(prev_idx) else next_idx
        element = blocks[idx].element
        if good_idx is None or blocks[good_idx].element.tag in HEADING_TAGS:
            return element.tag == "p"
        return (element.tag, element.parent) == (
            blocks[good_idx].element.tag,
            blocks[good_idx].element.parent,
        )

    return list(
        map(
            should_keep,
            range(len(blocks)),
            forward_fill(decided_indices),
            forward_fill(decided_indices[::-1])[::-1],
        )
    )


def _is_marked_article(element: Element) -> bool:
    attributes = element.attributes
    return element.tag in ("article", "main") or attributes.get("role") == "main"


def _is_boilerplate(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    if not element.attributes or element.tag in ("html", "body", "main", *HEADING_TAGS):
        return False
    names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return any(
        _BOILERPLATE_WORDS.intersection(words) and _MODIFIER_WORDS.isdisjoint(words)
        for words in tokenized_names
    )


def _is_header(element: Element) -> bool:
    return element.tag == "header" or any(
        "header" in element.attributes.get(name, "") for name in ("class", "id")
    )


def _coverage_mask(n_blocks: int, elements: list[Element]) -> list[bool]:
    """Return a mask of the blocks contained in any of the given elements."""
    deltas = [0] * (n_blocks + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _totals(values):
    """Return a function that sums the per-block ``values`` over an element's blocks."""
    prefix_sums = list(accumulate(values, initial=0))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.start]


def _non_boilerplate_mask(
    blocks: list[Block], elements: list[Element], rules: BlockRules
) -> list[bool]:
    """Return a mask of the blocks that are outside all boilerplate elements."""
    article_mask = _coverage_mask(
        len(blocks), list(filter(_is_marked_article, elements))
    )
    count_headlines = _totals(block.element.tag == "h1" for block in blocks)
    count_article_headlines = _totals(
        block.element.tag == "h1" and in_article
        for block, in_article in zip(blocks, article_mask)
    )
    count_paragraphs = _totals(
        block.unlinked_chars >= rules.long_chars for block in blocks
    )

    def looks_like_boilerplate(element: Element) -> bool:
        first_block = blocks[element.start]
        if (
            first_block.element.tag in HEADING_TAGS
            and not count_headlines(element)
            and _COMMENTS_TITLE.fullmatch(first_block.text)
        ):
            return element.start > 0
        return _is_boilerplate(element) or (
            _is_header(element) and not article_mask[element.start]
        )

    def contains_article(element: Element) -> bool:
        is_page_form = element.tag == "form" and element.end - element.start == len(
            blocks
        )
        return bool(
            count_article_headlines(element)
            or count_paragraphs(element)
            and (is_page_form or count_headlines(element))
        )

    non_empty = (element for element in elements if element.start < element.end)
    boilerplate = [
        element
        for element in non_empty
        if looks_like_boilerplate(element) and not contains_article(element)
    ]
    return [not covered for covered in _coverage_mask(len(blocks), boilerplate)]


def _find_article_elements(
    blocks: list[Block],
    elements: list[Element],
    content_mask: list[bool],
    rules: BlockRules,
) -> list[Element]:
    """Return the elements that contain the article, or an empty list if none can be identified.

    The search walks up the tree from the headline, falling back to the longest block. It stops at an
    element marked as an article or, failing that, at the first one with a large enough share of the
    page's unlinked text or with multiple paragraphs alongside the headline.
    """
    if not any(content_mask):
        return []
    unlinked_chars = [
        block.unlinked_chars * is_content
        for block, is_content in zip(blocks, content_mask)
    ]
    count_chars = _totals(unlinked_chars)
    count_paragraphs = _totals(length >= rules.long_chars for length in unlinked_chars)
    article_mask = _coverage_mask(
        len(blocks), list(filter(_is_marked_article, elements))
    )
    content_indices = (idx for idx in range(len(blocks)) if content_mask[idx])
    seed_idx = max(
        content_indices,
        key=lambda idx: (
            blocks[idx].element.tag == "h1",
            article_mask[idx],
            unlinked_chars[idx],
        ),
    )
    has_headline = blocks[seed_idx].element.tag == "h1"

    element = blocks[seed_idx].element
    while element.tag not in ("", "html", "body"):
        text_ratio = count_chars(element) / max(count_chars(elements[0]), 1)
        if _is_marked_article(element) and (has_headline or text_ratio >= 1 / 5):
            return [element]
        has_enough_text = (
            text_ratio >= 1 / 3 or count_paragraphs(element) > 1
            if has_headline
            else text_ratio >= 2 / 3
        )
        if (
            has_enough_text
            and not article_mask[seed_idx]
            and element.end > element.start + 1
        ):
            return [
                other
                for other in elements
                if other is element or _are_article_fragments(other, element)
            ]
        element = element.parent
    return []


def _are_article_fragments(left: Element, right: Element) -> bool:
    """Return whether two elements are sibling fragments of one article split by other content."""
    css_class = left.attributes.get("class")
    are_matching_siblings = (
        left.tag == right.tag
        and left.parent is right.parent
        and css_class == right.attributes.get("class")
    )
    return are_matching_siblings and bool(css_class or left.tag == "section")
