"""Inputs and conventions that the queries share."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rarelens.errors import UnusableInput
from rarelens.frames import create_local_dataframe
from rarelens.functions.columns import quoted
from rarelens.layout import PAYMENTS
from rarelens.operators.labelled import Labelled, filter_complete_rows
from rarelens.sources.csv_files import write_files
from rarelens.sources.saved_models import load_model
from rarelens.sources.scratch import new_scratch_path
from rarelens.sources.tables import read_table

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

FEATURES = PAYMENTS.features

# The saved model that is in use.
CHAMPION = "champion"


def with_output_schema(schema: str) -> Callable[[Query], Query]:
    """Declare a query's columns.

    Where the input has no result (one class only, no optimum, no valid model), the reason is logged
    and the query gives no rows.
    """

    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def run(spark: SparkSession, folder: str) -> DataFrame:
            columns = StructType.fromDDL(schema)
            try:
                return query(spark, folder).selectExpr(*map(quoted, columns.names))
            except UnusableInput as reason:
                log.warning("%s gives no rows: %s", query.__name__, reason)
                return create_local_dataframe(spark, [], columns)

        run.schema = schema
        return run

    return decorate


def read_labelled_payments(spark: SparkSession, folder: str) -> Labelled:
    """The history's payments with class 0 or 1 and finite features."""
    return Labelled.of(read_table(spark, folder, "card_txns"), PAYMENTS)


def read_complete_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The history's payments with finite features, whatever their class."""
    return filter_complete_rows(read_table(spark, folder, "card_txns"), FEATURES)


def champion(spark: SparkSession, folder: str) -> list[float]:
    return load_model(read_table(spark, folder, "model_terms"), FEATURES, CHAMPION)


def restore_csv_files(spark: SparkSession, folder: str) -> str:
    """Write the archived CSV lines back out as files, and return their folder."""
    csv_folder = new_scratch_path(spark, "csv")
    write_files(read_table(spark, folder, "txn_csv_lines"), csv_folder)
    return csv_folder
