"""Extract a page's main content by minimum-cut labelling of its text blocks.

A linear classifier gives each block the log-odds of being content. Positive values become edge
capacities from the source, and negative values edge capacities to the sink. Adjacent blocks and DOM
siblings are connected by smoothness edges. The minimum cut is the labelling that minimises the sum
of unary and pairwise costs (Greig, Porteous and Seheult, 1989), so a short line inside the article
is kept while a long one among the menus is dropped.
"""

from __future__ import annotations

import itertools
import operator
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
from pyspark.sql import DataFrame

from rarelens.layout import Layout
from rarelens.llm import corpus
from rarelens.llm.block_features import BlockFeatures, extract_block_features
from rarelens.llm.html_blocks import Block, Element, parse_blocks
from rarelens.llm.texts import slice_batches
from rarelens.operators.lasso import fit_lasso_path
from rarelens.operators.logistic import build_class_stratum_weights

# Capacities are integers in units of 0.01 log-odds, which keeps the flow computation exact.
_RESOLUTION = 100


@dataclass(frozen=True)
class Weights:
    """Classifier coefficients and penalties for giving neighbouring blocks different labels.

    The default classifier was trained with ``fit_weights`` on synthetic pages of many layouts, with
    and without semantic elements or descriptive names. Training on your own pages may do better.
    """

    classifier: BlockFeatures = BlockFeatures(
        bias=-1.9,
        inside_article=3.0,
        beside_article=-4.1,
        inside_landmark=-11.0,
        named_furniture=-10.1,
        hinted_furniture=-9.8,
        inside_record=-8.8,
        inside_core=3.3,
        under_headline=2.5,
        beside_headline=-6.3,
        link_share=-3.1,
        surrounding_links=-6.9,
        log_length=0.0,
        ends_sentence=1.6,
        headline=7.8,
        subheading=1.4,
    )
    adjacent: float = 3.0
    siblings: float = 0.8
    # Multiplier for smoothness edges that cross an explicit boundary in the markup.
    across_marks: float = 0.1


def extract_main_text(pages: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """Add ``text``, the content blocks of the ``html`` column joined by newlines.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are excluded.
    Also adds ``n_blocks`` and ``n_content_blocks``. Pages that are null, empty or have no content
    yield ``""``. Each page is processed in full and independently: no shuffle or deduplication.
    """

    def extract_batches(batches):
        for batch in slice_batches(batches, column="html"):
            results = [
                _extract_page_text(html, weights) for html in batch["html"].to_pylist()
            ]
            yield [list(column) for column in zip(*results, strict=True)]

    schema = "text string, n_blocks int, n_content_blocks int"
    return corpus.with_computed_columns(
        pages, extract_batches, schema, html=corpus.text_or_empty("html")
    )


def fit_weights(pages: DataFrame, penalty: float = 0.001) -> Weights:
    """Fit the classifier by logistic regression on pages with ground-truth main ``text``.

    Blocks that align with lines of that text are labelled as content. All blocks are used.
    ``penalty`` is a fraction of the L1 penalty that drops all features; it keeps weights finite
    under perfect separation. Raises ``ClassBalanceError`` unless both classes are present.
    """

    def build_training_rows(batches):
        for batch in slice_batches(batches, column="html"):
            rows = [
                row for page in batch.to_pylist() for row in _labelled_blocks(**page)
            ]
            if rows:
                yield list(np.array(rows, float).T)

    layout = Layout(BlockFeatures._fields[1:], label="is_content")
    labelled_pages = pages.select(
        *(corpus.text_or_empty(name).alias(name) for name in ("html", "text"))
    )
    schema = ", ".join(f"{name} double" for name in layout.data_columns)
    blocks = corpus.store(
        corpus.map_batches(labelled_pages, build_training_rows, schema)
    )
    [fit] = fit_lasso_path(
        blocks, layout, build_class_stratum_weights(), [penalty], cache=False
    )
    return Weights(BlockFeatures(*fit.coefficients))


def _labelled_blocks(html: str, text: str) -> list[tuple]:
    blocks, elements = parse_blocks(html)
    matches = SequenceMatcher(
        None, [b.text for b in blocks], text.split("\n")
    ).get_matching_blocks()
    content_idx = {match.a + i for match in matches for i in range(match.size)}
    indexed_features = enumerate(extract_block_features(blocks, elements))
    return [(*features[1:], i in content_idx) for i, features in indexed_features]


def _extract_page_text(html: str, weights: Weights) -> tuple[str, int, int]:
    blocks, elements = parse_blocks(html)
    features = list(extract_block_features(blocks, elements))
    log_odds = [
        round(_RESOLUTION * sum(map(operator.mul, weights.classifier, f)))
        for f in features
    ]
    edges = []
    for a, b, cost in _build_smoothness_edges(blocks, weights):
        scale = (
            1
            if features[a].is_marked == features[b].is_marked
            else weights.across_marks
        )
        edges.append((a, b, round(_RESOLUTION * cost * scale)))
    content = [
        block.text for block in itertools.compress(blocks, minimum_cut(log_odds, edges))
    ]
    return "\n".join(content), len(blocks), len(content)


def _build_smoothness_edges(
    blocks: list[Block], weights: Weights
) -> Iterator[tuple[int, int, float]]:
    """Link each block to its predecessor (decaying with tree distance) and its previous sibling."""
    last_child = {}
    for i, block in enumerate(blocks):
        if i:
            distance = _tree_distance(blocks[i - 1].element, block.element)
            yield i - 1, i, weights.adjacent / max(2, distance * distance / 2)
        if block.element.parent in last_child:
            yield last_child[block.element.parent], i, weights.siblings
        last_child[block.element.parent] = i


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance


def minimum_cut(
    terminals: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the minimum cut's source side, preferring the smallest side on ties.

    A positive terminal is a capacity from the source, a negative one a capacity to the sink, and
    edges are undirected. Flow is pushed along shortest augmenting paths. If a search cannot reach
    the sink, all visited nodes are fixed on the source side and skipped by later searches.
    """
    supply = list(terminals)
    residual = [Counter() for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] += capacity
        residual[b][a] += capacity
    source_side = [False] * len(supply)

    for start in range(len(supply)):
        while supply[start] > 0 and not source_side[start]:
            predecessors = {start: None}
            queue = deque([start])
            while queue and supply[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in predecessors:
                    source_side[node] = True
                break
            end, path = queue[0], []
            node = end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side
