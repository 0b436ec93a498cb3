"""Per-block markup, position and text features for the ``main_text`` classifier."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

from rarelens.llm.html_blocks import Block, Element

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article div li section".split())
_LABEL_LENGTH = 60


class BlockFeatures(NamedTuple):
    """A block's feature vector, or a classifier's log-odds coefficient for each feature."""

    bias: float
    inside_article: float
    beside_article: float
    # Inside a landmark element such as ``nav`` or ``aside``.
    inside_landmark: float
    # Inside an element whose class or id is a boilerplate keyword (named) or contains one (hinted).
    named_furniture: float
    hinted_furniture: float
    # Inside one of several similar, labelled siblings, such as comments or teasers.
    inside_record: float
    # Inside the element with the most body text.
    inside_core: float
    # For pages without article markup: inside or outside the smallest element that contains the
    # headline and some text after it.
    under_headline: float
    beside_headline: float
    link_share: float
    surrounding_links: float
    log_length: float
    ends_sentence: float
    headline: float
    subheading: float

    @property
    def is_marked(self) -> bool:
        """Whether any markup feature flags the block as boilerplate."""
        signals = self.inside_landmark, self.named_furniture, self.hinted_furniture
        return any((*signals, self.inside_record))


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> Iterator[BlockFeatures]:
    page = _PageIndex(blocks, elements)
    in_article = page.inside(lambda element: element.role == "article")
    headline = page.headline()
    wrappers = page.wrappers(headline, in_article)
    in_landmark, in_named = (
        page.inside(lambda element: element.role == role and element not in wrappers)
        for role in ("landmark", "named")
    )
    in_hinted = page.hinted(wrappers)
    in_record = page.inside((page.records() - wrappers).__contains__)
    boilerplate = in_landmark | in_named | in_record
    core = page.core(boilerplate, headline)
    in_core = page.inside(lambda e: e is core)
    has_article = bool(in_article - boilerplate)
    headline_range = range(0) if has_article else page.titled_by(headline, boilerplate)
    for index, block in enumerate(blocks):
        element = block.element
        yield BlockFeatures(
            bias=1,
            inside_article=element in in_article,
            beside_article=has_article and element not in in_article,
            inside_landmark=element in in_landmark,
            named_furniture=element in in_named,
            hinted_furniture=element in in_hinted,
            inside_record=element in in_record,
            inside_core=element in in_core,
            under_headline=index in headline_range,
            beside_headline=bool(headline_range) and index not in headline_range,
            link_share=block.link_share,
            surrounding_links=page.link_share(element.parent or element),
            log_length=min(max(math.log(len(block.text) / 50), -0.5), 2.5),
            ends_sentence=_ends_sentence(block),
            headline=element is headline,
            subheading=element.tag in _HEADING_TAGS and element is not headline,
        )


class _PageIndex:
    """Index of the DOM tree with each element's text length and block range."""

    def __init__(self, blocks: list[Block], elements: list[Element]) -> None:
        self._blocks, self._elements = blocks, elements
        self._length = Counter()
        self._unlinked = Counter()
        self._first = defaultdict(lambda: len(blocks))
        self._last = defaultdict(lambda: -1)
        for index, block in enumerate(blocks):
            length = len(block.text)
            self._add(
                block.element, length, length * (1 - block.link_share), index, index
            )
        for element in reversed(elements):
            tables = self._length, self._unlinked, self._first, self._last
            self._add(element.parent, *(table[element] for table in tables))

    def _add(
        self, element: Element, length: int, unlinked: float, first: int, last: int
    ) -> None:
        self._length[element] += length
        self._unlinked[element] += unlinked
        self._first[element] = min(self._first[element], first)
        self._last[element] = max(self._last[element], last)

    def inside(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching ``predicate`` and all their descendants."""
        matched = set()
        for element in self._elements:
            if element.parent in matched or predicate(element):
                matched.add(element)
        return matched

    def hinted(self, wrappers: set[Element]) -> set[Element]:
        """Return elements with a boilerplate hint and their descendants, stopping at articles.

        Hints are ignored on elements that cover most of the page, and on sections with a heading,
        where the class or id may simply repeat that heading.
        """
        matched = set()
        for element in filter(self._length.get, self._elements):
            if element.parent in matched and element.role != "article":
                matched.add(element)
            elif element.role == "hinted" and element not in wrappers:
                has_heading = self._blocks[self._first[element]].element.tag in (
                    "h2",
                    "h3",
                )
                if not has_heading and not self._dominates(element):
                    matched.add(element)
        return matched

    def _dominates(self, element: Element) -> bool:
        return (
            2 * self._unlinked[element] > self._unlinked[None]
            and element.tag != "header"
        )

    def link_share(self, element: Element) -> float:
        return 1 - self._unlinked[element] / self._length[element]

    def headline(self) -> Element | None:
        """Return the first top-ranked heading, preferably outside boilerplate and in an article."""
        in_boilerplate = self.inside(
            lambda element: element.role in ("landmark", "named")
        )
        in_article = self.inside(lambda element: element.tag in ("article", "main"))

        def sort_key(heading: Element) -> tuple:
            is_article_title = heading.tag == "h1" and heading in in_article
            return not is_article_title, heading in in_boilerplate, heading.tag

        headings = (
            block.element
            for block in self._blocks
            if block.element.tag in _HEADING_TAGS
        )
        return min(headings, key=sort_key, default=None)

    def wrappers(
        self, headline: Element | None, in_article: set[Element]
    ) -> set[Element]:
        """Return the elements that wrap the main content and so never count as boilerplate.

        Examples are a page-wide form, a ``has-sidebar`` layout and the article's own header.
        """
        matched = set()
        for element in reversed(self._elements):
            if element.tag == "main" or element in matched:
                matched.update((element, element.parent))
        element, contains_article = headline, False
        while element:
            contains_article |= element.role == "article"
            is_main_content = self._dominates(element) or element in in_article
            if contains_article or (headline.tag == "h1" and is_main_content):
                matched.add(element)
            element = element.parent
        return matched

    def records(self) -> set[Element]:
        """Return structurally similar siblings that start or end with a label, such as a byline."""

        def is_label(block: Block) -> bool:
            if block.element.tag in _HEADING_TAGS:
                return block.link_share > 0.5
            return len(block.text) < _LABEL_LENGTH and not _ends_sentence(block)

        groups = defaultdict(list)
        for element in self._elements:
            if (
                element.tag in _CONTAINER_TAGS
                and self._first[element] < self._last[element]
            ):
                first = self._blocks[self._first[element]]
                last = self._blocks[self._last[element]]
                if label := next(filter(is_label, (first, last)), None):
                    signature = (
                        element.tag,
                        element.name,
                        label.element.tag,
                        label.element.name,
                    )
                    groups[element.parent, signature, label is first].append(element)
        return {
            element for group in groups.values() if len(group) > 1 for element in group
        }

    def titled_by(self, headline: Element | None, boilerplate: set[Element]) -> range:
        """Return the block range from the headline to the end of its container.

        The range is empty if the container spans the whole page.
        """
        if (
            headline is None
            or headline in boilerplate
            or headline.tag not in ("h1", "h2")
        ):
            return range(0)
        start, element = self._first[headline], headline
        while element.parent and (
            element.tag == "header" or self._last[element] <= start
        ):
            element = element.parent
        spans_page = self._length[element] == self._length[None]
        return range(start, start if spans_page else self._last[element] + 1)

    def core(
        self, boilerplate: set[Element], headline: Element | None
    ) -> Element | None:
        """Return the main content container, scored by its children's and grandchildren's text.

        If the headline precedes the container within the same parent, return that parent instead.
        """
        scores = Counter()
        for block in self._blocks:
            if block.element not in boilerplate:
                length = len(block.text) * (1 - block.link_share)
                parent = block.element.parent
                scores[parent or block.element] += length
                if parent and parent.parent:
                    scores[parent.parent] += length / 2
        core = max(scores, key=scores.get, default=None)
        if core and headline and core.parent and core.parent.tag not in ("", "body"):
            if self._first[core.parent] <= self._first[headline] < self._first[core]:
                return core.parent
        return core


def _ends_sentence(block: Block) -> bool:
    return block.text.rstrip("\"'”’»)")[-1:] in ".!?…。"
