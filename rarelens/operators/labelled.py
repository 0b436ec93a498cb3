"""Validation and filtering of training rows, with per-class counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.errors import ClassBalanceError
from rarelens.functions.columns import (
    all_finite,
    binary_label,
    nested_literal,
    is_finite,
    quoted,
    vector,
)
from rarelens.layout import Layout
from rarelens.frames import fits_in_cache, repartition_for_cache, spread
from rarelens.sources.scratch import materialise


def filter_complete_rows(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose features are all finite, as required for scoring."""
    return df.filter(all_finite(feature_cols))


def is_usable(layout: Layout) -> Column:
    """Return a predicate for valid training rows: finite features and a numeric 0/1 label."""
    return F.col(layout.label).isin(0, 1) & all_finite(layout.features)


def filter_usable_rows(df: DataFrame, layout: Layout) -> DataFrame:
    return df.filter(is_usable(layout))


def validate_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """Tag each row with a validation status: ``usable``, ``bad_class`` or ``incomplete``.

    Adds ``label`` (0, 1 or null), ``n_bad_features``, ``first_bad_feature`` and ``status``.
    """
    feature_names = nested_literal(layout.features, "array<string>")
    names_if_invalid = F.zip_with(
        vector(layout.features),
        feature_names,
        lambda value, name: F.when(~is_finite(value), name),
    )
    invalid_features = F.when(
        ~all_finite(layout.features), F.array_compact(names_if_invalid)
    )
    status = (
        F.when(F.col("label").isNull(), "bad_class")
        .when(F.col("_bad").isNotNull(), "incomplete")
        .otherwise("usable")
    )
    validation_cols = {
        "n_bad_features": F.coalesce(F.array_size("_bad"), F.lit(0)),
        "first_bad_feature": F.get("_bad", 0),
        "status": status,
    }
    checked_df = df.withColumns(
        {"label": binary_label(layout.label), "_bad": invalid_features}
    )
    return checked_df.withColumns(validation_cols).drop("_bad")


@dataclass(frozen=True)
class Labelled:
    """The usable rows of a table, with precomputed class counts."""

    rows: DataFrame
    layout: Layout
    n_positives: int
    n_negatives: int
    checksum: int | None = None
    _lock: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def of(cls, df: DataFrame, layout: Layout) -> Labelled:
        """Select the usable rows and compute class counts and an order-independent ``checksum``."""
        columns = list(map(quoted, layout.columns))
        usable_df = filter_usable_rows(df.selectExpr(*columns), layout)
        n_positives, n_negatives, checksum = usable_df.agg(
            F.count_if(F.col(layout.label) == 1),
            F.count_if(F.col(layout.label) == 0),
            F.expr(f"bit_xor(xxhash64({', '.join(columns)}))"),
        ).first()
        return cls(usable_df, layout, n_positives, n_negatives, checksum)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def n_rows(self) -> int:
        return self.n_positives + self.n_negatives

    @property
    def cacheable(self) -> bool:
        """Whether the rows plus an equally sized resample fit in the executor cache."""
        return fits_in_cache(self.spark, 2 * self.n_rows, len(self.layout.columns))

    @property
    def spread_rows(self) -> DataFrame:
        """The rows, partitioned for expensive per-row computation."""
        return spread(self.rows, self.n_rows, self.layout.id)

    @property
    def fitting_rows(self) -> DataFrame:
        """``spread_rows``, repartitioned for caching if the dataset is ``cacheable``."""
        df = self.spread_rows
        return (
            repartition_for_cache(df, self.n_rows, self.layout.id)
            if self.cacheable
            else df
        )

    @property
    def negatives(self) -> DataFrame:
        return self.rows.filter(F.col(self.layout.label) == 0)

    @property
    def positives(self) -> DataFrame:
        """The minority class, materialised once to avoid rescanning the majority class."""
        with self._lock:
            return self._written_positives

    @cached_property
    def _written_positives(self) -> DataFrame:
        return materialise(self.rows.filter(F.col(self.layout.label) == 1))

    def require(self, min_positives: int = 1, rare: bool = False) -> None:
        """Raise ``ClassBalanceError`` if there are too few positives or no negatives.

        If ``rare`` is set, also raise when positives outnumber negatives.
        """
        counts = f"{self.n_positives} positives and {self.n_negatives} negatives"
        if self.n_positives < min_positives or self.n_negatives == 0:
            raise ClassBalanceError(
                f"need {min_positives} positives and a negative; got {counts}"
            )
        if rare and self.n_positives > self.n_negatives:
            raise ClassBalanceError(f"class 1 must be the rarer class; got {counts}")
