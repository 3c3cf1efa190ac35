"""Main text extraction from web pages, using a minimum cut to separate content from boilerplate.

Each text block is a node, connected to the source or sink by a classifier's log-odds that it is content. Edges also
connect it to the previous block and its previous DOM sibling, with capacities that decay with tree distance. This
keeps a short line within an article and drops a fluent teaser among links, though each would be misclassified alone.

Pages are processed within their input partitions, without a shuffle.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count, pairwise
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframes.llm import page_marks as marks
from crawlframes.llm.min_cut import min_cut_source_side
from crawlframes.llm.page_blocks import HEADINGS, Block, Element, parse_layout

SAMPLE_PAGES = 2_000

_ITEM_TAGS = frozenset("dd dt li td th".split())
_SENTENCE_ENDS = tuple(".!?:;\"'…”。！？")

# Log-odds penalty for marked boilerplate, and the edge capacity between blocks of the same element.
_BOILERPLATE_PENALTY = 20.0
_SMOOTHNESS = 3.0
_MAX_NEIGHBOUR_DISTANCE = 6
_QUANTIZATION_SCALE = 16
_EXAMPLES_PER_LABEL = 5


class Features(NamedTuple):
    """A block's feature vector, with values in [0, 1], or the classifier's corresponding weights."""

    bias: float
    in_core: float
    log_length: float
    link_share: float
    ends_sentence: float
    is_paragraph: float
    is_headline: float


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression on blocks. The default weights serve as the prior for ``fit``."""

    weights: Features = Features(-7.0, 6.0, 4.5, -3.5, 0.6, 0.6, 6.5)

    def fit(
        self, pages: DataFrame, sample_pages: int = SAMPLE_PAGES
    ) -> "BlockClassifier":
        """Refine the weights on the ``html`` of at most ``sample_pages`` pages, sampled by lowest id hash.

        Weak labels come from pages with an article element: its unmarked blocks are content, and marked blocks around
        it are boilerplate. If there are no such pages, the weights are unchanged.
        """
        hashed = pages.select(
            F.xxhash64("page_id").alias("draw"), F.make_valid_utf8("html").alias("html")
        )
        max_hash = (
            hashed.select("draw")
            .orderBy("draw")
            .limit(sample_pages)
            .agg(F.max("draw"))
            .first()[0]
        )
        sample = (
            hashed.filter(F.col("draw") <= F.lit(max_hash))
            .groupBy("draw")
            .agg(F.max("html").alias("html"))
        )
        # Safe to collect: features are quantized, so there are at most a few thousand distinct rows.
        examples = sample.mapInArrow(
            _extract_training_examples,
            "features array<double>, label double, count bigint",
        )
        rows = sorted(examples.groupBy("features", "label").sum("count").collect())
        return (
            BlockClassifier(self._most_probable(*map(np.array, zip(*rows))))
            if rows
            else self
        )

    def _most_probable(
        self, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> Features:
        """Compute MAP weights under a unit-variance normal prior, using Newton steps with a Hessian upper bound.

        Blocks from one site are highly correlated, and labels derived from markup are noisy and skewed towards content.
        Each class is therefore capped at the same small effective sample size.
        """
        weights = prior = np.array(self.weights)
        class_totals = np.where(labels, counts @ labels, counts @ (1 - labels))
        counts = counts * np.minimum(1, _EXAMPLES_PER_LABEL / class_totals)
        hessian_bound = (features.T * counts / 4) @ features + np.eye(len(prior))
        for _ in range(200):
            residuals = labels - 1 / (1 + np.exp(-features @ weights))
            weights = weights + np.linalg.solve(
                hessian_bound, (counts * residuals) @ features + prior - weights
            )
        return Features(*weights.round(4).tolist())


def main_text(html: Column, classifier: BlockClassifier = BlockClassifier()) -> Column:
    """Extract the article from the full ``html``: one block per line in page order, decoded and whitespace-normalized.

    Returns an empty string, never null, for null HTML or a page without an article. Malformed or truncated markup and
    invalid UTF-8 are tolerated. Ties between minimum-cost labellings go to the one with the least content.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_Page(page.as_py() or "").main_text(classifier.weights) for page in pages],
            pa.string(),
        )

    return extract(F.make_valid_utf8(html))


def _extract_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (
        _Page(html or "") for batch in batches for html in batch["html"].to_pylist()
    )
    if counts := Counter(example for page in pages for example in page.examples()):
        features, labels = zip(*counts)
        columns = [
            [list(map(float, row)) for row in features],
            list(map(float, labels)),
            list(counts.values()),
        ]
        yield pa.record_batch(columns, names=["features", "label", "count"])


class _Page:
    """A parsed page: its blocks, the elements marked as boilerplate, and its main content container (the "core")."""

    def __init__(self, html: str):
        self._title, self._elements, self._blocks = parse_layout(html)
        self._prose = dict.fromkeys(self._elements, 0.0)
        for block in self._blocks:
            self._prose[block.element] += len(block.text) * (1 - block.link_share)
        self._in_article = self._within(
            {element for element in self._elements if element.tag == "article"}
        )
        self._marked = self._within(self._boilerplate())
        self._in_core = self._within({self._core()})
        self._headline = self._find_headline()

    def main_text(self, weights: Features) -> str:
        logits = (
            sum(map(mul, weights, self._features(b)))
            - _BOILERPLATE_PENALTY * (b.element in self._marked)
            for b in self._blocks
        )
        is_content = min_cut_source_side(
            [round(_QUANTIZATION_SCALE * logit) for logit in logits], self._edges()
        )
        return "\n".join(
            block.text for block, keep in zip(self._blocks, is_content) if keep
        )

    def examples(self) -> set[tuple[Features, bool]]:
        """Return (features, label) pairs, deduplicated so that long pages don't dominate training."""
        content = self._in_article - self._marked
        labelled = content and content | (self._marked - self._in_core)
        return {
            (self._features(b), b.element in content)
            for b in self._blocks
            if b.element in labelled
        }

    def _features(self, block: Block) -> Features:
        in_core = block.element in self._in_core
        tag = block.element.tag
        log_length = min(len(block.text).bit_length() / 10, 1)
        link_share = math.ceil(4 * block.link_share - 0.5) / 4
        ends_sentence = block.text.endswith(_SENTENCE_ENDS)
        is_paragraph = tag == "p" or tag in _ITEM_TAGS and not link_share
        return Features(
            1,
            in_core,
            log_length,
            link_share,
            ends_sentence,
            is_paragraph,
            block is self._headline,
        )

    def _find_headline(self) -> Block | None:
        """Find the h1 or h2 that starts the core after any menus, or precedes it with at most a byline in between."""
        unmarked = [
            block for block in self._blocks if block.element not in self._marked
        ]
        can_start = (
            b.element in self._in_core
            and (b.link_share < 0.5 or b.element.tag in HEADINGS)
            for b in unmarked
        )
        start = next(compress(count(), can_start), 0)
        candidates = reversed(unmarked[max(0, start - 2) : start + 1])
        return next(
            (block for block in candidates if block.element.tag in ("h1", "h2")), None
        )

    def _edges(self) -> Iterator[tuple[int, int, int]]:
        """Yield smoothness edges. Marked and unmarked blocks are never connected, as boilerplate can appear anywhere.

        The headline has no edges to earlier blocks, since it starts the article.
        """
        last_node, last_child = {}, {}
        for node, block in enumerate(self._blocks):
            element = block.element
            marked = block.element in self._marked
            neighbours = {
                last_node.get(marked),
                last_child.get((element.parent, marked)),
            } - {None}
            for neighbour in () if block is self._headline else neighbours:
                distance = _tree_distance(element, self._blocks[neighbour].element)
                yield neighbour, node, round(
                    _QUANTIZATION_SCALE * _SMOOTHNESS / 2 ** max(0, distance - 1)
                )
            last_node[marked] = last_child[element.parent, marked] = node

    def _within(self, elements: set[Element]) -> set[Element]:
        """Add all descendants to ``elements`` in place and return the set."""
        for element in self._elements:
            if element.parent in elements:
                elements.add(element)
        return elements

    def _around(self, elements: set[Element]) -> set[Element]:
        """Add all ancestors to ``elements`` in place and return the set."""
        for element in self._elements[:0:-1]:
            if element in elements:
                elements.add(element.parent)
        return elements

    def _boilerplate(self) -> set[Element]:
        """Return the elements marked as boilerplate, excluding the article's own header and wrappers."""
        prose = dict(self._prose)
        for element in self._elements[:0:-1]:
            prose[element.parent] += prose[element]
        has_title, has_heading, has_content = (
            self._around(set(filter(predicate, self._elements)))
            for predicate in (
                lambda e: e.tag in ("h1", "main"),
                lambda e: e.tag in HEADINGS,
                _is_content,
            )
        )

        def is_marked(element: Element) -> bool:
            words = marks.name_words(element.names) | {element.tag}
            signals = [
                element in has_title,
                element in has_content,
                2 * prose[element] > prose[self._elements[0]],
            ]
            if element.tag in marks.BOILERPLATE_TAGS or words & marks.BOILERPLATE_NAMES:
                return not (signals[0] and signals[2])
            if words & marks.HEADER_NAMES:
                return not (
                    element in has_heading
                    and (element in self._in_article or words & marks.ARTICLE_NAMES)
                )
            return bool(words & marks.LAYOUT_NAMES) and sum(signals) < 2

        wrappers = has_content | {
            element
            for element in prose
            if 2 * prose[element] > prose[self._elements[0]]
        }
        inferred = {
            *self._captioned(wrappers),
            *self._nested_articles(),
            *self._closing_notice(),
        }
        return set(filter(is_marked, self._elements)) | (
            inferred - has_title - {self._elements[0]}
        )

    def _captioned(self, wrappers: set[Element]) -> Iterator[Element]:
        """Yield elements introduced by a caption like '3 comments': its section if a heading, else its container."""
        captions = [
            b
            for b in self._blocks
            if marks.CAPTION.fullmatch(b.text) and not self._title.startswith(b.text)
        ]
        if not captions:
            return
        first_blocks = {}
        for block in self._blocks:
            element = block.element
            while element and element not in first_blocks:
                first_blocks[element], element = block, element.parent
        for caption in captions:
            is_label = caption.element.tag not in HEADINGS and not caption.link_share
            containers = [caption.element, caption.element.parent][: 1 + is_label]
            yield from (
                e
                for e in containers
                if first_blocks.get(e) is caption and e not in wrappers
            )
        headings = {
            caption.element for caption in captions if caption.element.tag != "h1"
        }
        section_levels = {}
        for element in self._elements:
            if element.tag in HEADINGS and element.tag <= (
                section_levels.get(element.parent) or "h6"
            ):
                section_levels[element.parent] = (
                    element.tag if element in headings else None
                )
            if section_levels.get(element.parent):
                yield element

    def _nested_articles(self) -> set[Element]:
        """Return articles nested in an article with its own paragraphs, the HTML convention for reader comments."""
        nested = {
            e
            for e in self._in_article
            if e.tag == "article" and e.parent in self._in_article
        }
        outer_elements = nested and self._in_article - self._within(set(nested))
        return (
            nested
            if any(
                element.tag == "p" and self._prose[element]
                for element in outer_elements
            )
            else set()
        )

    def _closing_notice(self) -> list[Element]:
        """Return the page's trailing copyright notice, if it is outside any container."""
        last = self._elements[-1]
        is_standalone = last.depth == 1 and [
            block.element is last for block in self._blocks[-2:]
        ] == [False, True]
        return (
            [last]
            if is_standalone and marks.COPYRIGHT.match(self._blocks[-1].text)
            else []
        )

    def _core(self) -> Element:
        """Return the element with the highest depth-weighted score for unmarked prose, or its enclosing article.

        The weight of prose halves with each level of nesting. A name such as 'post' doubles the score, as does an h1;
        a heading that is a prefix of the page title multiplies it by eight.
        """
        scores = defaultdict(float)
        log2_boosts = defaultdict(int)
        multi_block = set()
        for previous, block in pairwise([None, *self._blocks]):
            element = block.element
            if previous and previous.element is element:
                multi_block.add(element)
            if (
                element.tag in HEADINGS
                and element not in self._marked
                and not block.link_share
            ):
                boost = 3 if self._title.startswith(block.text) else element.tag == "h1"
                log2_boosts[element.parent] = max(log2_boosts[element.parent], boost)
        for element in (
            element
            for element in reversed(self._elements)
            if element not in self._marked
        ):
            is_container = (
                element in scores
                or _is_content(element)
                or element in multi_block
                and element.tag != "p"
            )
            if element.parent and not is_container:
                is_scored = element.tag not in HEADINGS or element in self._in_article
                scores[element.parent] += is_scored * self._prose[element]
                continue
            scores[element] += self._prose[element]
            log2_boosts[element] += _is_content(element) + (element in self._in_article)
            if element.parent:
                scores[element.parent] += scores[element] / 2
        core = max(
            scores, key=lambda element: scores[element] * 2 ** log2_boosts[element]
        )
        heading_parents = {
            element.parent for element in self._elements if element.tag in HEADINGS
        }
        while (
            core.parent in self._in_article
            or core.tag == "section"
            and core.parent in heading_parents
        ):
            core = core.parent
        return core


def _is_content(element: Element) -> bool:
    if element.tag in ("article", "main"):
        return True
    return element.tag in ("div", "section", "td") and bool(
        marks.CONTENT_NAMES & marks.name_words(element.names)
    )


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_NEIGHBOUR_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
