"""The main job: fit rebalancing strategies, compute their curves and maintain a leaderboard.

The output folder contains::

    leaderboard/                 one row per finished strategy (a stored table)
    runs/<run>/coefficients/     coefficient summaries of the strategies fitted in that run
    runs/<run>/balance/          training row count and total weight per class
    runs/<run>/curves/           precision-recall and ROC curves

A full report adds these tables, using the same samples and fits::

    runs/<run>/summary/          the leaderboard's fit statistics, with residual quartiles
    runs/<run>/chart_points/     every hundredth point of the curves, with captions
    runs/<run>/suspect_rows/     the rows whose probability is exactly 0, exactly 1 or missing
    runs/<run>/dependence/       the undersampled model's partial dependence on one feature

A strategy is committed only when its folder is recorded in the leaderboard, which is written last.
Partial output from a crash is therefore never read, and the next run refits those strategies.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelens.errors import ClassBalanceError
from rarelens.frames import cached, create_local_dataframe, union_all
from rarelens.functions.draws import DEFAULT_SEED
from rarelens.layout import PAYMENTS, Layout
from rarelens.operators import dependence, rebalance
from rarelens.operators.curves import curve_areas
from rarelens.operators.labelled import Labelled
from rarelens.operators.logistic import LogisticFit, build_coefficient_table
from rarelens.operators.scoring import score_quality_aggregates
from rarelens.plans import diagnostics
from rarelens.plans.intake import normalise, run_on_csv, store_profile
from rarelens.plans.strategies import (
    STRATEGIES,
    chart_points,
    validate_strategies,
    fit_strategies,
    compute_strategy_curves,
)
from rarelens.session import run_concurrently
from rarelens.sources.stored import StoredTable

# Strategies that must give both classes the same total weight.
EXACTLY_BALANCED = ("weight_down", "weight_up", "oversample", "undersample")

LEADERBOARD_SCHEMA = (
    "strategy string, finished_in_run int, run_folder string, fingerprint string, "
    f"{diagnostics.SUMMARY_SCHEMA}, train_negatives bigint, train_positives bigint, "
    "negatives_weight double, positives_weight double, coefficients array<double>, "
    "n_scored bigint, n_positives bigint, n_missing bigint, n_zero bigint, n_one bigint, "
    "mean_prob double, auc double, average_precision double"
)
_BALANCE_SCHEMA = (
    "strategy string, class int, n_rows bigint, n_added bigint, total_weight double"
)
_DEPENDENCE_SCHEMA = "strategy string, var_name string, grid_index int, var_value double, mean_logit double"


class ReportOptions(NamedTuple):
    """Options for the full report, whose outputs require extra scans.

    ``rows`` holds all loaded rows, including unusable ones. ``feature`` is the feature to compute
    partial dependence for.
    """

    rows: DataFrame
    feature: str


class Comparison:
    """A restartable comparison of strategies, stored in one output folder."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self._board = StoredTable(
            spark, f"{output}/leaderboard", schema=LEADERBOARD_SCHEMA
        )

    def leaderboard(self) -> DataFrame:
        return self._board.read()

    def read(self, name: str) -> DataFrame:
        """Read a per-run table, such as ``curves``, for all finished strategies."""
        run_folders = sorted({row.run_folder for row in self._finished()})
        if not run_folders:
            raise FileNotFoundError(f"no strategy has finished in {self.output}")
        return union_all(
            self.spark.read.parquet(f"{self.output}/{folder}/{name}")
            for folder in run_folders
        )

    def run(
        self,
        data: Labelled,
        strategies: Sequence[str] = STRATEGIES,
        seed: int = DEFAULT_SEED,
        must_converge: Sequence[str] = ("weight_down",),
        together: int = len(STRATEGIES),
        report: ReportOptions | None = None,
    ) -> DataFrame:
        """Run any unfinished ``strategies`` and return the leaderboard.

        Results for different data or a different seed are stale and are superseded. If a fit named
        in ``must_converge`` fails to converge, the run stops and publishes nothing further.

        Strategies are fitted and stored in batches of size ``together``, starting with those that
        must converge. Larger batches share more passes; smaller ones lose less work in a crash.
        """
        if together < 1:
            raise ValueError("together must be at least 1")
        validate_strategies(data, strategies)
        fingerprint = f"seed {seed}, {data.n_rows} rows, checksum {data.checksum}"
        if report:
            dependence.resolve_sweep_features(data.layout.features, [report.feature])
            fingerprint += f", report on {report.feature}"
        finished = [row for row in self._finished() if row.fingerprint == fingerprint]
        pending = [s for s in strategies if s not in {row.strategy for row in finished}]
        pending.sort(key=lambda strategy: strategy not in must_converge)
        run_number = 1 + max((row.finished_in_run for row in finished), default=0)
        for offset in range(0, len(pending), together):
            fits = fit_strategies(data, pending[offset : offset + together], seed)
            _validate_fits(fits, must_converge)
            folder = f"runs/{run_number:04d}-{uuid.uuid4().hex[:12]}"
            metrics = self._store_run(
                data, fits, f"{self.output}/{folder}", seed, report
            )
            finished += [
                (
                    name,
                    run_number,
                    folder,
                    fingerprint,
                    *_build_fit_summary_row(name, fit),
                    *metrics[name],
                )
                for name, fit in fits.items()
            ]
            self._board.replace(
                create_local_dataframe(self.spark, finished, LEADERBOARD_SCHEMA)
            )
        return self.leaderboard()

    def _finished(self) -> list[Row]:
        return self.leaderboard().collect() if self._board.exists() else []

    def _store_run(
        self,
        data: Labelled,
        fits: Mapping[str, LogisticFit],
        folder: str,
        seed: int,
        report: ReportOptions | None,
    ) -> dict[str, tuple]:
        """Write a run's tables and return each strategy's metrics, aggregated from its curve."""
        layout = data.layout

        def write_table(name: str, df: DataFrame) -> DataFrame:
            (df.coalesce(1) if df.isLocal() else df).write.parquet(f"{folder}/{name}")
            return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")

        def store_curves() -> list[Row]:
            with ExitStack() as stack:
                # Cache the sorted scores so that only the final curves are written to storage.
                cache_fn = (
                    (lambda df: stack.enter_context(cached(df)))
                    if data.cacheable
                    else None
                )
                curves = write_table(
                    "curves", compute_strategy_curves(data, fits, cache_fn)
                )
            if report:
                write_table("chart_points", chart_points(curves, layout.label))
            is_positive = F.col(layout.label) == 1
            aggregates = [
                F.count("*"),
                F.count_if(is_positive),
                *score_quality_aggregates(),
                *curve_areas(is_positive),
            ]
            return curves.groupBy("strategy").agg(*aggregates).collect()

        tasks = [
            store_curves,
            lambda: write_table(
                "coefficients", build_coefficient_table(self.spark, fits)
            ),
            lambda: write_table("balance", _summarise_training_balance(data, fits)),
        ]
        if report:
            lineage_columns = [
                name for name in ("file_name", "line_no") if name in report.rows.columns
            ]
            keep_columns = [layout.id, *lineage_columns, layout.label]
            suspect_df = diagnostics.suspect_rows(
                report.rows, layout.features, fits, keep_columns
            )
            tasks += [
                lambda: write_table(
                    "summary",
                    diagnostics.summarise_fits_with_residuals(data, fits, seed),
                ),
                lambda: write_table("suspect_rows", suspect_df),
                lambda: write_table(
                    "dependence", _explain_undersample(data, fits, seed, report.feature)
                ),
            ]
        metrics, *_ = run_concurrently(self.spark, *tasks)
        return {strategy: tuple(values) for strategy, *values in metrics}


def compare_table(
    df: DataFrame,
    output: str,
    seed: int = DEFAULT_SEED,
    layout: Layout = PAYMENTS,
    strategies: Sequence[str] = STRATEGIES,
    together: int = len(STRATEGIES),
    report_on: str | None = None,
) -> DataFrame:
    """Compare strategies on a labelled table, store its data profile and return the leaderboard.

    Set ``report_on`` to a feature name to also write the full report tables.
    """
    spark = df.sparkSession
    rows = normalise(df, layout)
    report = ReportOptions(rows, report_on) if report_on else None

    def run_comparison() -> DataFrame:
        data = Labelled.of(rows, layout)
        comparison = Comparison(spark, output)
        return comparison.run(data, strategies, seed, together=together, report=report)

    return run_concurrently(
        spark, run_comparison, lambda: store_profile(rows, output, layout)
    )[0]


def compare_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    seed: int = DEFAULT_SEED,
    layout: Layout = PAYMENTS,
    strategies: Sequence[str] = STRATEGIES,
    report_on: str | None = None,
    **reading: bool,
) -> DataFrame:
    """Run ``compare_table`` on CSV files, passing the ``reading`` options to ``run_on_csv``."""

    def run_comparison(df: DataFrame) -> DataFrame:
        return compare_table(df, output, seed, layout, strategies, report_on=report_on)

    return run_on_csv(spark, csv_folder, output, layout, run_comparison, **reading)


def _explain_undersample(
    data: Labelled, fits: Mapping[str, LogisticFit], seed: int, feature: str
) -> DataFrame:
    """Compute the undersampled model's mean logit over a feature's range, on its training rows."""
    if "undersample" not in fits:
        return create_local_dataframe(data.spark, [], _DEPENDENCE_SCHEMA)
    train_df = rebalance.undersample(data, seed)
    coefficients = fits["undersample"].coefficients
    points = dependence.logit_dependence(
        train_df, data.layout.features, coefficients, [feature]
    )
    dependence_df = points.withColumn("strategy", F.lit("undersample"))
    return dependence_df.to(StructType.fromDDL(_DEPENDENCE_SCHEMA)).coalesce(1)


def _validate_fits(
    fits: Mapping[str, LogisticFit], must_converge: Sequence[str]
) -> None:
    for name, fit in fits.items():
        if name in EXACTLY_BALANCED and not math.isclose(
            *fit.class_weight, rel_tol=1e-9
        ):
            raise ClassBalanceError(
                f"{name} left the classes at weights {fit.class_weight}"
            )
        if name in must_converge:
            fit.require_converged(name)


def _build_fit_summary_row(name: str, fit: LogisticFit) -> tuple:
    class_stats = (*map(round, fit.class_rows), *fit.class_weight)
    return (*diagnostics.summary(name, fit), *class_stats, fit.coefficients)


def _summarise_training_balance(
    data: Labelled, fits: Mapping[str, LogisticFit]
) -> DataFrame:
    """Return the row count, rows added (or removed) and total weight per strategy and class."""
    rows = [
        (
            name,
            label,
            round(n_rows),
            round(n_rows) - n_original,
            fit.class_weight[label],
        )
        for name, fit in fits.items()
        for label, (n_rows, n_original) in enumerate(
            zip(fit.class_rows, (data.n_negatives, data.n_positives))
        )
    ]
    return create_local_dataframe(data.spark, rows, _BALANCE_SCHEMA)
