"""A change of basis that turns the margins of selected outlier rows into coordinates.

If a row with values of 1e30 in several features constrains a fit, its margin is a sum of huge terms
that must cancel to a few dozen. Double-precision coefficients cannot represent that, and the row
would dominate the Hessian. Gaussian elimination with that row as the pivot leaves it extreme in
only one coordinate, which represents its margin at full precision. Rows with the same sentinel
values cancel exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Beyond this margin a row has no influence on a fit, even if it contains the largest double.
SATURATED_MARGIN = 1500

# A row qualifies as a pivot if an entry is this many times its column's typical magnitude. For
# saturated rows, whose terms need less cancellation, the threshold increases with the margin.
_PIVOT_SIZE = 300


class Basis(NamedTuple):
    """The eliminated ``columns`` in order, each with its pivot row as of that elimination step."""

    columns: tuple[int, ...] = ()
    pivots: tuple[np.ndarray, ...] = ()

    def express(self, rows: np.ndarray) -> np.ndarray:
        """Transform ``rows`` into this basis, preserving their margins."""
        for column, pivot in zip(self.columns, self.pivots):
            rows = _eliminate(rows, column, pivot)
        return rows


def choose_basis(
    rows: np.ndarray, margins: np.ndarray, scales: np.ndarray
) -> tuple[Basis, list[int]]:
    """Pivot on the rows with the worst margin cancellation; return the basis and their indices.

    ``scales`` holds each column's typical magnitude, or infinity if it must not be eliminated.
    """
    basis = Basis()
    pivot_indices = []
    scales = scales.copy()
    # Among rows of equal magnitude, prefer the most influential. Bucketing the margins keeps the
    # choice stable.
    margins = np.abs(margins)[:, None]
    penalty = np.where(margins < SATURATED_MARGIN, 1 + margins // 12, 10 * margins)
    while (scores := np.abs(rows) / scales / penalty).max(initial=0) >= _PIVOT_SIZE:
        row, column = divmod(int(scores.argmax()), len(scales))
        basis = Basis((*basis.columns, column), (*basis.pivots, rows[row].copy()))
        pivot_indices.append(row)
        rows, scales[column] = _eliminate(rows, column, rows[row]), np.inf
    return basis, pivot_indices


def _eliminate(rows: np.ndarray, column: int, pivot: np.ndarray) -> np.ndarray:
    factors = rows[:, column] / pivot[column]
    reduced = rows - factors[:, None] * pivot
    # Zero out rounding error in cancelled entries so it is not mistaken for an extreme value.
    reduced[np.abs(reduced) <= 4 * np.finfo(float).eps * np.abs(rows)] = 0
    reduced[:, column] = factors
    return reduced
