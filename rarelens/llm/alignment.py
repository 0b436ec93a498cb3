"""Banded bit-parallel alignment of two hash sequences (Myers, 1999; Hyyrö, 2003)."""

from __future__ import annotations

import numpy as np

_FIRST_BAND = 256


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    The band starts narrow and widens up to ``max_edits``, so similar texts are cheap to compare
    even when they are long.
    """
    if len(a) < len(b):
        a, b = b, a
    # Strip the common prefix and suffix, which need no edits. Reversing both keeps the distance.
    for _ in range(2):
        prefix_len = np.append(a[: len(b)] != b, True).argmax()
        a, b = a[prefix_len:][::-1], b[prefix_len:][::-1]
    length_diff = len(a) - len(b)
    if length_diff > max_edits:
        return False
    if length_diff + np.count_nonzero(a[: len(b)] != b) <= max_edits:
        return True
    rows, columns = a.tolist(), b.tolist()
    band = length_diff + _FIRST_BAND
    while banded_edit_distance(rows, columns, min(band, max_edits)) > max_edits:
        if band >= max_edits:
            return False
        band *= 4
    return True


def banded_edit_distance(rows: list[int], columns: list[int], max_edits: int) -> int:
    """Return the minimum alignment cost within the diagonals reachable in ``max_edits`` edits.

    The result is exact if the edit distance is at most ``max_edits``, and an upper bound
    otherwise. Requires ``0 <= len(rows) - len(columns) <= max_edits``.
    """
    length_diff = len(rows) - len(columns)
    margin = (max_edits - length_diff) // 2
    width = length_diff + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_bit = 1 << (width - 1)

    # Bit i of ``v_pos`` / ``v_neg`` marks a vertical delta of +1 / -1 into row ``top + i``.
    v_pos, v_neg, top, cost_above = band_mask, 0, 0, 0
    # Maps each symbol to a start row and a bitmask of its occurrences from that row onwards.
    symbol_masks, next_row = {}, 0
    for column, symbol in enumerate(columns):
        if column > margin:
            cost_above += (v_pos & 1) - (v_neg & 1)
            v_pos = v_pos >> 1 | last_bit
            v_neg = v_neg >> 1
            top = top + 1
        for row_symbol in rows[next_row : top + width]:
            start, bits = symbol_masks.get(row_symbol, (next_row, 0))
            if start < top:
                start, bits = top, bits >> (top - start)
            symbol_masks[row_symbol] = start, bits | 1 << (next_row - start)
            next_row += 1
        start, bits = symbol_masks.get(symbol, (top, 0))
        match_mask = bits >> (top - start) if start < top else bits << (start - top)

        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & band_mask
        v_neg = h_pos & diag_zero & band_mask
        cost_above += 1
    row_mask = (1 << (len(rows) - top)) - 1
    return cost_above + (v_pos & row_mask).bit_count() - (v_neg & row_mask).bit_count()
