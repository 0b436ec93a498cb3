"""Mean, standard deviation and variance aggregates that are safe for all finite doubles.

Spark's built-in aggregates square their input, which overflows above 1e154 and underflows below
1e-162. These versions also aggregate scaled-down and scaled-up values, then select a result by the
maximum magnitude. Scale factors are powers of two, so scaling is exact, and one pass is enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelens.functions.columns import as_column

_SCALE_FACTOR = 2.0**600
_MAX_SAFE_MAGNITUDE = 1e120


def mean(value: Column | str, count: Column | None = None) -> Column:
    """Compute the arithmetic mean, using ``count`` as a frequency weight if given."""
    if count is None:
        return _aggregate_with_scaling(F.avg, as_column(value))
    return _aggregate_with_scaling(
        lambda x: F.try_divide(F.sum(x * count), F.sum(count)), as_column(value)
    )


def deviation(value: Column | str) -> Column:
    """Compute the sample standard deviation."""
    return _aggregate_with_scaling(F.stddev_samp, as_column(value))


def variance(value: Column | str) -> Column:
    """Compute the sample variance; infinite only if the true value exceeds the largest double."""
    return _aggregate_with_scaling(F.var_samp, as_column(value), squared=True)


def needs_scaling(value: Column | str) -> Column:
    """Return an aggregate that flags possible overflow or underflow in Spark's built-in aggregates.

    The built-ins are twice as fast as the scaled versions.
    """
    max_abs = F.max(F.abs(as_column(value)))
    return (max_abs > 0) & ~max_abs.between(
        1 / _MAX_SAFE_MAGNITUDE, _MAX_SAFE_MAGNITUDE
    )


def _aggregate_with_scaling(
    aggregate: Callable[[Column], Column], value: Column, squared: bool = False
) -> Column:
    def aggregate_at_scale(scale: float) -> Column:
        return aggregate(value * (1 / scale)) * scale * (scale if squared else 1.0)

    max_abs = F.max(F.abs(value))
    return (
        F.when(max_abs > _MAX_SAFE_MAGNITUDE, aggregate_at_scale(_SCALE_FACTOR))
        .when(max_abs < 1 / _MAX_SAFE_MAGNITUDE, aggregate_at_scale(1 / _SCALE_FACTOR))
        .otherwise(aggregate(value))
    )
