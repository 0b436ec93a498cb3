"""Data preparation: load and profile CSV files, and quarantine invalid rows before fitting."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.frames import lowercase_columns, union_all
from rarelens.functions.columns import binary_label
from rarelens.layout import PAYMENTS, Layout
from rarelens.operators.column_types import INFERRED_TYPES
from rarelens.operators.labelled import is_usable, filter_usable_rows, validate_rows
from rarelens.operators.profile import class_balance, profile_table
from rarelens.session import run_concurrently
from rarelens.sources.csv_files import LoadedCsv, read_csv, read_csv_by_name
from rarelens.sources.csv_tables import read_csv_numbers, read_csv_table
from rarelens.sources.stored import publish


def run_on_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    layout: Layout,
    job: Callable[[DataFrame], DataFrame],
    by_name: bool = False,
    verbatim: bool = False,
    quoted_text: bool = False,
) -> DataFrame:
    """Run ``job`` on CSV rows and store the ``files`` and ``rejects`` tables in ``output``.

    Files must contain exactly the features followed by the label, unless columns are resolved
    ``by_name``. ``quoted_text`` also resolves by name and allows commas and line breaks in quoted
    fields. The files have no id column, so ids are assigned by file name and then line number.
    """
    if quoted_text:
        loaded = read_csv_numbers(spark, csv_folder, layout.data_columns)
    else:
        reader = read_csv_by_name if by_name else read_csv
        loaded = reader(spark, csv_folder, layout.data_columns, verbatim=verbatim)
    result, *_ = run_concurrently(
        spark,
        lambda: job(loaded.rows.withColumnRenamed("row_id", layout.id)),
        lambda: publish(loaded.files, f"{output}/files"),
        lambda: publish(loaded.rejects, f"{output}/rejects"),
    )
    return result


def load_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    layout: Layout = PAYMENTS,
    **reading: bool,
) -> DataFrame:
    """Load and return CSV rows, passing the ``reading`` options to ``run_on_csv``."""
    return run_on_csv(spark, csv_folder, output, layout, lambda df: df, **reading)


def ingest_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    types: Sequence[str] = INFERRED_TYPES,
) -> LoadedCsv:
    """Load CSV files with schema inference and store the typed ``rows``, ``files`` and ``rejects``.

    Reruns overwrite all three tables, so rows are never duplicated.
    """
    tables = read_csv_table(spark, csv_folder, types)._asdict()
    tasks = (
        partial(publish, table, f"{output}/{name}") for name, table in tables.items()
    )
    return LoadedCsv(*run_concurrently(spark, *tasks))


def normalise(df: DataFrame, layout: Layout = PAYMENTS) -> DataFrame:
    """Lower-case the column names and encode the label as 0, 1 or null."""
    return lowercase_columns(df).withColumn(layout.label, binary_label(layout.label))


def store_profile(df: DataFrame, output: str, layout: Layout = PAYMENTS) -> None:
    """Profile a job's input and store the ``profile`` and ``class_balance`` tables."""
    publish(profile_table(df, layout.data_columns, layout.id), f"{output}/profile")
    publish(class_balance(df, layout.label), f"{output}/class_balance")


def split_training_rows(
    df: DataFrame, output: str, layout: Layout = PAYMENTS
) -> DataFrame:
    """Write the ``usable`` and ``quarantine`` tables and return each row's validation status."""
    label = binary_label(layout.label).alias("label")
    valid_df = filter_usable_rows(df, layout).select(layout.id, *layout.features, label)
    invalid_df = validate_rows(df.filter(~is_usable(layout).eqNullSafe(True)), layout)
    usable, quarantine = run_concurrently(
        df.sparkSession,
        lambda: publish(valid_df, f"{output}/usable"),
        lambda: publish(invalid_df, f"{output}/quarantine"),
    )
    usable_with_status = usable.withColumns(
        {"n_bad_features": F.lit(0), "status": F.lit("usable")}
    )
    status_df = union_all([usable_with_status, quarantine])
    return status_df.select(
        layout.id, "label", "n_bad_features", "first_bad_feature", "status"
    )
