"""Word-level substring deduplication using fixed-block anchors.

Each document is indexed as non-overlapping blocks of half a window, so every window contains at
least one complete block. Every sliding block-sized word sequence probes that index. Each match is
extended word by word in both directions, and neighbouring extended matches are merged into maximal
exact repeats. The ``repeats`` module distributes the indexing, probing and matching.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rarelens.llm.repeats import NO_DOCUMENT, Anchors, remove_repeats
from rarelens.llm.texts import Words, dense_ids, expand_counts, window_hashes


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every ``window``-word sequence also found in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``,
    ``spans`` (the maximal removed spans, as half-open word ranges) and ``kept_text``, the remaining
    words joined by single spaces.

    Windows are matched against the original input, not the deduplicated output. Repeats within a
    document are kept, and rows with the same id are not deduplicated against each other. Rows with
    a null id are excluded from matching. Null text is treated as empty, and long texts are not
    truncated.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    return remove_repeats(docs, FixedBlocks(window), "n_words", "kept_text string")


class FixedBlocks:
    units = Words
    # There is one probe per word; this is the approximate size of a prose word plus its space.
    bytes_per_anchor = 6

    def __init__(self, window: int):
        self.window = window
        self._block = (window + 1) // 2
        self._reach = window - self._block
        self.bytes_per_piece = (window + self._reach) * self.bytes_per_anchor

    def anchors(self, texts: Words) -> Anchors:
        """Return a probe anchor per word position, indexing those at block boundaries."""
        sizes = np.diff(texts.offsets)
        row, positions = expand_counts(
            np.where(sizes >= self.window, sizes - self._block + 1, 0)
        )
        return Anchors(
            hash=window_hashes(texts.hashes(), self._block)[
                texts.offsets[row] + positions
            ],
            row=row,
            at=positions,
            first_window=np.maximum(positions - self._reach, 0),
            last_window=np.minimum(positions, sizes[row] - self.window),
            indexed=positions % self._block == 0,
        )

    def repeated_windows(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Extend all matches in a shard at once, without pairing probes with indexed blocks.

        Matches on the same block form an equivalence class, which is refined by each further word.
        A probe extends as long as its class contains an indexed block from an earlier document.
        """
        block_size = self._block
        context_size = self._reach
        n_pieces = len(pieces)
        word_lists = pc.split_pattern(pieces["piece"], b" ")
        row, positions = expand_counts(word_lists.value_lengths().to_numpy())
        anchor_offset = pieces["lead"].to_numpy()
        n_windows = pieces["windows"].to_numpy()
        word_ids = np.zeros((block_size + 2 * context_size, n_pieces), np.int64)
        word_ids[positions + context_size - anchor_offset[row], row] = (
            dense_ids(word_lists.flatten()) + 1
        )

        def refine(class_ids, keys):
            return dense_ids(class_ids << 32 | keys)

        *_, block_classes = itertools.accumulate(
            word_ids[context_size : context_size + block_size], refine
        )
        left_classes = list(
            itertools.accumulate(
                word_ids[:context_size][::-1], refine, initial=block_classes
            )
        )
        right_classes = list(
            itertools.accumulate(
                word_ids[context_size + block_size :], refine, initial=block_classes
            )
        )

        doc_ids = pieces["doc_id"].to_numpy()
        indexed_doc_ids = np.where(
            pieces["indexed"].to_numpy(zero_copy_only=False), doc_ids, NO_DOCUMENT
        )
        is_repeated = np.zeros((n_pieces, context_size + 1), bool)
        for n_left in range(context_size + 1):
            class_ids = refine(
                left_classes[n_left], right_classes[context_size - n_left]
            )
            min_doc = np.full(n_pieces, NO_DOCUMENT)
            np.minimum.at(min_doc, class_ids, indexed_doc_ids)
            offset = anchor_offset - n_left
            is_match = (
                (offset >= 0) & (offset < n_windows) & (min_doc[class_ids] < doc_ids)
            )
            is_repeated[is_match, offset[is_match]] = True
        return np.nonzero(is_repeated)
