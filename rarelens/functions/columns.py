"""Column expressions for missing values, labels and probabilities.

Expressions over all features are built as SQL strings, which takes one Py4J call instead of
one call per operator.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    return F.col(quoted(value)) if isinstance(value, str) else value


def is_missing(value: Column | str) -> Column:
    """Check whether the value is null or NaN."""
    return as_column(value).isNull() | F.isnan(as_column(value))


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite.

    Spark orders NaN above infinity, so one comparison covers both.
    """
    return F.coalesce(F.abs(as_column(value)) < math.inf, F.lit(False))


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def all_finite(columns: Sequence[str]) -> Column:
    """Check that all ``columns`` are finite, using ``x * 0 = 0``, which holds only for finite x.

    Each column has its own predicate. Spark's constraint propagation copies a predicate for every
    combination of column aliases, so one over 30 renamed columns would expand to 2 ** 30.
    """
    return F.expr(" AND ".join(f"{quoted(name)} * 0D <=> 0D" for name in columns))


def vector(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into an array of doubles."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )


def binary_label(value: Column | str) -> Column:
    """Cast a numeric or string label to the integer 0 or 1; any other value becomes null."""
    number = as_column(value).try_cast("double")
    return F.when(number == 0, 0).when(number == 1, 1)


def probability(logit: Column | str) -> Column:
    """Compute the sigmoid as ``odds / (1 + odds)``, returning 1 where the odds overflow."""
    odds = F.exp(as_column(logit))
    # For logits >= 40, ``1 + odds`` equals ``odds`` in double precision, so the ratio is already 1.
    return F.when(as_column(logit).between(40.0, math.inf), 1.0).otherwise(
        odds / (1 + odds)
    )


def valid_probability(value: Column | str) -> Column:
    """Return the value if it is in [0, 1], otherwise null."""
    return F.when(as_column(value).between(0.0, 1.0), as_column(value))


def share(numerator: Column | str, denominator: Column | str | int) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    divisor = (
        F.lit(denominator) if isinstance(denominator, int) else as_column(denominator)
    )
    return F.try_divide(as_column(numerator), divisor)


def metric_caption(title: Column | str, metric: str, value: Column | str) -> Column:
    """Format a chart caption such as ``base: avg precision = 0.7500``; null for a null value."""
    formatted = F.bround(as_column(value), 4).cast("decimal(18, 4)").cast("string")
    return F.concat(as_column(title), F.lit(f": {metric} = "), formatted)


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Encode a nested Python value as a single JSON literal, which Catalyst constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
