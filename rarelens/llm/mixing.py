"""Sample a corpus to target token shares, using only DataFrame operations.

Targets are set separately for each *margin*: source, language, topic. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), finds a weight for each cell (a combination of margin
values) by rescaling the weights to each margin in turn until they converge. The weight, capped at
1, is the sampling probability of the cell's documents, so sampling is without replacement.

Raking runs only on the aggregated cell table. If its measured size is small, window functions run
several sweeps per job. Otherwise, e.g. when sources are web domains, each step is an aggregation
and a join.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.errors import ConvergenceError
from rarelens.frames import BROADCAST_BYTES
from rarelens.functions.columns import as_column
from rarelens.functions.draws import DEFAULT_SEED, uniform
from rarelens.llm import corpus
from rarelens.llm.topics import with_topics
from rarelens.sources.scratch import materialise_with_metrics

log = logging.getLogger(__name__)

# Approximate UTF-8 bytes per subword token. This is far more stable across languages and scripts
# than words per token.
BYTES_PER_TOKEN = 3

_SWEEPS_PER_JOB = 6

# Raking has stalled once a sweep reduces the error by less than this fraction of the tolerance.
_STALLED = 0.02


@dataclass(frozen=True)
class TemperedTarget:
    """Target shares proportional to ``tokens ** exponent``, which upweights rarer values.

    Each value is capped at about ``max_boost`` times its natural share; otherwise a single rare
    label would limit the size of the whole sample. Token counts reflect adjustments by earlier
    margins. Tempering only ``within`` each value of an earlier margin prevents conflicts between
    the two, e.g. when each topic occurs in only one language.
    """

    exponent: float = 0.5
    max_boost: float = 1.5
    within: str | None = None


@dataclass(frozen=True)
class Margin:
    """A document attribute and its target: a tempering rule or relative weights by value.

    Null is treated as a regular value. Values missing from the weights get zero weight, and the
    weights of values with no tokens are redistributed among the others.
    """

    value: Column | str
    target: TemperedTarget | Mapping[str | None, float] = TemperedTarget()


# Topics are numerous and skewed, so tempering them as strongly would overconstrain the other two.
DEFAULT_MARGINS = {
    "source": Margin("source"),
    "lang": Margin("lang"),
    "topic": Margin("topic", TemperedTarget(exponent=0.9, within="lang")),
}


def calibrate(
    docs: DataFrame,
    margins: Mapping[str, Margin] = DEFAULT_MARGINS,
    tokens: Column | None = None,
    fill: float = 0.8,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add ``n_tokens``, the calibrated ``probability``, ``selected`` and ``targets_met``.

    Each margin adds its value and that value's ``<name>_wanted`` and ``<name>_achieved`` shares.
    The expected sample size is ``fill`` times the largest token budget at which every value could
    still supply its share. Raking continues until every margin's total absolute share error is
    within ``tolerance``, or until it stalls on conflicting targets. A stall raises
    ``ConvergenceError`` if explicit weights are unmet, and sets ``targets_met`` to false if only
    tempered targets are.

    ``tokens`` defaults to a numeric ``n_tokens`` column, e.g. from ``count_tokens``, falling back
    to an estimate from the text's byte length; null counts as 0. A missing ``topic`` column is
    added by ``with_topics``. A document with no tokens gets its cell's probability, which is 0 if
    the whole cell has no tokens. Random draws depend only on ``seed``, ``doc_id`` and the text, so
    they are deterministic across retries, and exact duplicate rows are kept or dropped together.
    """
    if not 0 < fill <= 1:
        raise ValueError("fill must be above 0 and at most 1")
    if tokens is None:
        has_token_counts = dict(docs.dtypes).get("n_tokens") in (
            "int",
            "bigint",
            "double",
        )
        estimate = F.ceil(F.octet_length("text") / BYTES_PER_TOKEN)
        tokens = F.col("n_tokens") if has_token_counts else estimate
    required_cols = {
        margin.value for margin in margins.values() if isinstance(margin.value, str)
    }
    if "topic" in required_cols - {name.lower() for name in docs.columns}:
        docs = with_topics(docs)
    random_draw = uniform(seed, "mixing", F.xxhash64("doc_id", corpus.text_or_empty()))
    annotated = docs.withColumns(
        {name: as_column(margin.value) for name, margin in margins.items()}
        | {
            "n_tokens": F.coalesce(tokens.cast("long"), F.lit(0)),
            "selected": random_draw,
        }
    )
    keys = {f"margin_{i}": F.col(name).cast("string") for i, name in enumerate(margins)}
    by_cell = annotated.groupBy(*(value.alias(key) for key, value in keys.items()))
    cells = by_cell.agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0")
    row_bytes = F.octet_length(F.concat_ws("", *keys)) + 40 * (len(keys) + 1)
    cells, total_bytes = corpus.store_and_sum(cells, row_bytes)

    raking = _Raking(
        cells, margins, dict(zip(margins, keys)), few=total_bytes <= BROADCAST_BYTES
    )
    errors = dict(zip(margins, raking.run(fill, tolerance)))
    if unmet := {
        name: round(error, 4) for name, error in errors.items() if error > tolerance
    }:
        message = (
            f"the targets contradict each other; shares of tokens misplaced: {unmet}"
        )
        if not all(isinstance(margins[name].target, TemperedTarget) for name in unmet):
            raise ConvergenceError(message)
        log.warning(message)

    share_cols = (
        F.col(f"{key}_{kind}").alias(f"{name}_{kind}")
        for key, name in zip(keys, margins)
        for kind in ("wanted", "achieved")
    )
    rates = raking.cells.select(
        *keys, _sampling_probability().alias("probability"), *share_cols
    )
    rates = F.broadcast(rates) if raking.few else rates.hint("merge")
    probability = F.coalesce("probability", F.lit(0.0))
    sampling_cols = {
        "probability": probability,
        "selected": F.col("selected") < probability,
    }
    calibrated = corpus.join_metadata(annotated, rates, **keys).withColumns(
        sampling_cols
    )
    return calibrated.withColumn("targets_met", F.lit(not unmet))


def mix(
    docs: DataFrame, margins: Mapping[str, Margin] = DEFAULT_MARGINS, **options
) -> DataFrame:
    """Return the documents selected by ``calibrate``, with their original columns unchanged."""
    added_cols = {"n_tokens", "probability", "selected", "targets_met"}
    added_cols |= {
        name + suffix for name in margins for suffix in ("", "_wanted", "_achieved")
    }
    conflicting_cols = (name for name in docs.columns if name.lower() in added_cols)
    backups = {
        name: corpus.unique_column_name(docs, f"_{name}") for name in conflicting_cols
    }
    with_backups = docs.withColumns(
        {backup: as_column(name) for name, backup in backups.items()}
    )
    sample = calibrate(with_backups, margins, **options).filter("selected")
    return sample.select(
        *(as_column(backups.get(name, name)).alias(name) for name in docs.columns)
    )


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


class _Raking:
    """Fit weights for ``cells``, tracking the ``<key>_wanted`` and ``<key>_achieved`` shares.

    ``<key>_part`` is a cell's fraction of the tokens for its margin value. Weighting by it makes a
    sum over cells count each value once.
    """

    def __init__(
        self,
        cells: DataFrame,
        margins: Mapping[str, Margin],
        keys: Mapping[str, str],
        few: bool,
    ) -> None:
        self.cells = cells
        self._keys = keys
        self.few = few
        self._margins = {keys[name]: margin for name, margin in margins.items()}

    def run(self, fill: float, tolerance: float) -> list[float]:
        """Rake until converged or stalled, and return each margin's total absolute share error."""
        self._set_targets(fill)
        sweeps = _SWEEPS_PER_JOB if self.few else 1
        prev_error = math.inf
        while True:
            for key in list(self._margins) * sweeps:
                self._measure(key)
                factor = F.coalesce(
                    F.try_divide(f"{key}_wanted", f"{key}_achieved"), F.lit(0.0)
                )
                self.cells = self.cells.withColumn("weight", F.col("weight") * factor)
            error_exprs = {}
            for key in self._margins:
                self._measure(key)
                error_exprs[key] = F.expr(
                    f"sum({key}_part * abs({key}_achieved - {key}_wanted))"
                )
            errors = [
                error or 0.0
                for error in map(self._store(**error_exprs).get, error_exprs)
            ]
            if (
                max(errors) <= tolerance
                or prev_error - max(errors) < _STALLED * tolerance * sweeps
            ):
                return errors
            prev_error = max(errors)

    def _set_targets(self, fill: float) -> None:
        """Compute the target shares, the sample's token ``budget`` and the initial weights."""
        initial_cols = {
            "mass": F.col("tokens").cast("double"),
            "budget": F.lit(math.inf),
        }
        self.cells = self._gathered().withColumns(initial_cols)
        for key, margin in self._margins.items():
            self._add_totals([key], supply=F.sum("tokens"))
            self.cells = self.cells.withColumn(
                f"{key}_part", F.col("tokens") / F.col("supply")
            )
            if isinstance(margin.target, TemperedTarget):
                self._temper(key, margin.target)
                target = F.col("mass")
            else:
                weights = margin.target.items()
                cases = (
                    F.when(F.col(key).eqNullSafe(value), float(w))
                    for value, w in weights
                )
                target = F.col(f"{key}_part") * F.coalesce(*cases, F.lit(0.0))
            self._add_totals([key], wish=F.sum(target))
            self._add_totals(
                [], wishes=F.sum(target), room=F.min(F.try_divide("supply", "wish"))
            )
            max_budget = F.coalesce(F.col("room") * F.abs("wishes"), F.lit(0.0))
            share = F.try_divide("wish", "wishes")
            budget = F.least("budget", fill * max_budget)
            self.cells = self.cells.withColumns(
                {f"{key}_wanted": share, "budget": budget}
            )
        metrics = self._store(
            faults=F.count_if(F.col("budget") <= 0), total=F.sum("tokens")
        )
        if metrics["faults"]:
            raise ValueError(
                "target weights must not be negative, and some must fall on tokens"
            )
        weight = F.expr("mass / tokens * budget") / F.lit(metrics["total"])
        self.cells = self.cells.withColumn("weight", weight)

    def _temper(self, key: str, target: TemperedTarget) -> None:
        """Flatten the distribution of ``mass`` over ``key``, preserving its total."""
        group_keys = [self._keys[target.within]] if target.within else []
        mass = F.col("mass")
        self._add_totals([*group_keys, key], held=F.sum(mass))
        boost = F.pow("held", target.exponent - 1)
        self._add_totals(group_keys, natural=F.sum(mass), tempered=F.sum(mass * boost))
        boost = F.least(
            boost * F.col("natural") / F.col("tempered"), F.lit(target.max_boost)
        )
        self._add_totals(group_keys, capped=F.sum(mass * boost))
        self.cells = self.cells.withColumn(
            "mass", mass * boost * F.expr("natural / capped")
        )

    def _measure(self, key: str) -> None:
        share = F.col("tokens") * _sampling_probability() / F.col("budget")
        self._add_totals([key], **{f"{key}_achieved": F.sum(share)})

    def _add_totals(self, by: Sequence[str], **aggs: Column) -> None:
        if self.few:
            window_cols = {
                name: agg.over(Window.partitionBy(*by)) for name, agg in aggs.items()
            }
            self.cells = self.cells.withColumns(window_cols)
            return
        cells = corpus.store(self.cells)
        totals = cells.groupBy(*by).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        if by:
            self.cells = corpus.join_metadata(
                cells, totals, **{key: F.col(key) for key in by}
            )
        else:
            literals = (F.lit(value).cast("double") for value in totals.first())
            self.cells = cells.withColumns(dict(zip(aggs, literals)))

    def _store(self, **metric_exprs: Column) -> dict:
        self.cells, metrics = materialise_with_metrics(self.cells, **metric_exprs)
        self.cells = self._gathered()
        return metrics

    def _gathered(self) -> DataFrame:
        """Coalesce a small cell table to one partition so window functions avoid a shuffle."""
        return self.cells.coalesce(1) if self.few else self.cells
