"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import dataclasses
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rarelens.errors import UnusableInput
from rarelens.functions.draws import DEFAULT_SEED
from rarelens.layout import PAYMENTS, Layout
from rarelens.operators.drift import column_drift
from rarelens.operators.labelled import Labelled
from rarelens.operators.profile import profile_table
from rarelens.plans.comparison import compare_table
from rarelens.plans.explanation import explain_table, summarise_table
from rarelens.plans.intake import ingest_csv, load_csv, normalise
from rarelens.plans.screening import evaluate_lasso_path
from rarelens.plans.selection import select_strategy
from rarelens.plans.strategies import STRATEGIES
from rarelens.queries import catalogue
from rarelens.session import get_session
from rarelens.sources.csv_files import first_header
from rarelens.sources.csv_tables import LINEAGE_COLUMNS, read_csv_numbers
from rarelens.sources.scratch import scratch_scope
from rarelens.sources.stored import publish
from rarelens.streaming import csv_landing


def _resolve_layout(spark: SparkSession, args: argparse.Namespace) -> Layout:
    id_column = args.parquet_id or "row_id"
    if not args.by_position:
        return Layout(args.features, args.label, id_column)
    if args.parquet_id:
        return Layout.by_position(
            spark.read.parquet(args.input).columns, args.label, id_column
        )
    return Layout.by_position(first_header(spark, args.input), args.label, id_column)


def _load_input(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Layout]:
    layout = dataclasses.replace(
        _resolve_layout(spark, args), drop_aliased=args.drop_aliased
    )
    if args.parquet_id:
        return spark.read.parquet(args.input), layout
    return load_csv(spark, args.input, args.output, layout, quoted_text=True), layout


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df, layout = _load_input(spark, args)
    options = args.strategies, args.together, args.report_on
    leaderboard = compare_table(df, args.output, args.seed, layout, *options)
    summary = leaderboard.select(
        "strategy", "train_rows", "converged", "auc", "average_precision"
    )
    return summary.orderBy("average_precision", ascending=False)


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df, layout = _load_input(spark, args)
    return explain_table(df, args.output, layout, args.detailed, args.residuals)


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df, layout = _load_input(spark, args)
    return summarise_table(df, args.output, layout)


def _run_select(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df, layout = _load_input(spark, args)
    dataset = Labelled.of(normalise(df, layout), layout)
    results = select_strategy(
        dataset, args.output, args.strategies, args.folds, args.seed
    )
    return results.groupBy("strategy", "selected").avg("auc", "average_precision")


def _run_sparse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df, layout = _load_input(spark, args)
    lasso_path = evaluate_lasso_path(
        Labelled.of(normalise(df, layout), layout), args.output, args.steps
    )
    return lasso_path.drop("coefficients").orderBy("step")


def _run_drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    features = _resolve_layout(spark, args).features
    paths = (args.input, args.new)
    if args.parquet_id:
        baseline_df, new_df = map(spark.read.parquet, paths)
    else:
        baseline_df, new_df = (
            read_csv_numbers(spark, path, features).rows for path in paths
        )
    drift = publish(column_drift(baseline_df, new_df, features), f"{args.output}/drift")
    return drift.orderBy("psi", ascending=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df = ingest_csv(spark, args.input, args.output).rows
    if not (columns := df.drop(*LINEAGE_COLUMNS).columns):
        raise UnusableInput(f"{args.input} has no file with a good header")
    profile = profile_table(df, columns, "row_id", args.distinct)
    return publish(profile, f"{args.output}/profile").orderBy("position")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    layout = _resolve_layout(spark, args)
    streaming_query = csv_landing.start_ingest(
        spark, args.input, args.output, layout, args.every
    )
    streaming_query.awaitTermination()
    return csv_landing.quarantine(spark, args.output).read().groupBy("reason").count()


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = catalogue()[args.name](spark, args.tables)
    return publish(result, args.output) if args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rarelens", description="Rare-event classification on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_file_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "input", help="a CSV file with a header, or a folder of them"
        )
        command.add_argument("output", help="folder for the results; may be used again")
        command.set_defaults(run=handler, parquet_id=None, drop_aliased=False)
        return command

    def add_job(name: str, handler: Callable, summary: str) -> argparse.ArgumentParser:
        command = add_file_command(name, handler, summary)
        feature_group = command.add_mutually_exclusive_group()
        feature_group.add_argument(
            "--by-position",
            action="store_true",
            help="take the columns before the label",
        )
        feature_group.add_argument(
            "--features",
            nargs="+",
            type=str.lower,
            default=PAYMENTS.features,
            metavar="NAME",
            help="the feature columns (default: time, v1..v28, amount)",
        )
        command.add_argument(
            "--label", type=str.lower, default=PAYMENTS.label, help="0/1 column"
        )
        return command

    compare = add_job(
        "compare",
        _run_compare,
        "rank rebalancing strategies by AUC and average precision",
    )
    select = add_job(
        "select",
        _run_select,
        "choose a strategy by cross-validation and save its model",
    )
    select.add_argument("--folds", type=int, default=5)
    for command in (compare, select):
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)
        command.add_argument(
            "--strategies", nargs="+", choices=STRATEGIES, default=STRATEGIES
        )
    compare.add_argument(
        "--report-on",
        type=str.lower,
        metavar="NAME",
        help="also store residuals, chart points, suspect rows and the dependence on this feature",
    )
    compare.add_argument(
        "--together",
        type=int,
        default=len(STRATEGIES),
        metavar="N",
        help="store results after every N strategies (default: all at once, which is fastest)",
    )
    explain = add_job(
        "explain", _run_explain, "fit the plain model and trace its partial dependence"
    )
    explain.add_argument(
        "--detailed",
        type=str.lower,
        metavar="NAME",
        help="the feature to trace at 100 points",
    )
    explain.add_argument(
        "--residuals", action="store_true", help="also find residual quartiles"
    )
    fit = add_job("fit", _run_fit, "fit the plain model and store its full summary")
    for command in (compare, select, explain, fit):
        command.add_argument(
            "--drop-aliased",
            action="store_true",
            help="report constant and redundant features, and estimate the others",
        )
    sparse = add_job(
        "sparse", _run_sparse, "find how few features still rank the rare class well"
    )
    sparse.add_argument(
        "--steps", type=int, default=10, help="how often the penalty is halved"
    )
    drift = add_job(
        "drift", _run_drift, "measure how far the features of new rows have shifted"
    )
    drift.add_argument(
        "--new", required=True, help="the rows to compare with the input"
    )
    for command in (compare, select, explain, fit, sparse, drift):
        command.add_argument(
            "--parquet-id",
            metavar="NAME",
            help="read Parquet instead, with this unique integer id",
        )
    load = add_file_command(
        "load", _run_load, "load any CSV files with inferred types, and profile them"
    )
    load.add_argument(
        "--distinct", action="store_true", help="also count distinct values"
    )
    ingest = add_job(
        "ingest", _run_ingest, "load new CSV files, setting bad lines aside"
    )
    ingest.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '5 minutes'"
    )

    query_help = (f"  {name:33}{query.__doc__}" for name, query in catalogue().items())
    report = commands.add_parser(
        "report",
        help="run a ready-made query on the payment tables",
        epilog="queries:\n" + "\n".join(query_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report.add_argument("name", choices=catalogue(), metavar="QUERY")
    report.add_argument("tables", help="folder of the Parquet tables")
    report.add_argument("--output", help="store the whole result in this folder")
    report.set_defaults(run=_run_report)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return 1 if the input is unusable."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = get_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args).show(truncate=40)
    except UnusableInput as error:
        print(f"rarelens: {error}", file=sys.stderr)
        return 1
    return 0
