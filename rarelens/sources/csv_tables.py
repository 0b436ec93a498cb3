"""Load CSV files into one table, with quoted fields, columns matched by name and type inference.

Fields are comma-separated and trimmed of whitespace. A double-quoted field may contain commas,
line breaks and escaped (doubled) quotes. Each file's first line is its header, whose names are
lower-cased. Blank lines are skipped, and an empty field or ``NA`` is read as null.

A record is rejected with the first ``reason`` that applies: ``bad_header``, ``unclosed_quote``,
``bad_quote`` (text after a closing quote), ``field_count``, or ``bad_value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.frames import join_lookup
from rarelens.functions import csv_text
from rarelens.operators.column_types import INFERRED_TYPES, infer_types
from rarelens.sources.csv_files import LoadedCsv
from rarelens.sources.csv_records import read_records
from rarelens.sources.scratch import materialise, materialise_with_metrics

LINEAGE_COLUMNS = ("file_name", "line_no", "row_id")

# Without a limit, an unclosed quote would turn the rest of the file into a single record.
MAX_RECORD_LINES = 100_000


def read_csv_table(
    spark: SparkSession,
    folder: str,
    types: Sequence[str] = INFERRED_TYPES,
    max_record_lines: int = MAX_RECORD_LINES,
) -> LoadedCsv:
    """Load all columns, casting each to the first of ``types`` that fits all its loaded values.

    Columns follow ``LINEAGE_COLUMNS`` in order of first appearance, and are null for files that
    lack them. An empty name becomes ``column_<position>``, and a name that collides with
    ``LINEAGE_COLUMNS`` gets a trailing underscore. A header is invalid only if it is malformed or
    has duplicate names.
    """
    records_df = read_records(spark, folder, max_record_lines)
    headers_df, max_fields = _parse_headers(records_df)
    has_unique_names = F.size("names") == F.size(F.array_distinct("names"))
    header_columns_df = headers_df.filter(has_unique_names).select(
        "file_name", F.posexplode("names")
    )
    first_occurrences = (
        header_columns_df.groupBy("col")
        .agg(F.min(F.struct("file_name", "pos")).alias("at"))
        .collect()
    )
    names = [row.col for row in sorted(first_occurrences, key=lambda row: row.at)]

    positions_df = _locate_columns(headers_df, names, has_unique_names)
    value_columns = _placeholder_column_names(len(names))
    loaded = _build_loaded_csv(
        _split(records_df, positions_df, max_fields, len(names)), len(names)
    )
    column_types = zip(value_columns, infer_types(loaded.rows, value_columns, types))
    typed_columns = (F.col(name).cast(data_type) for name, data_type in column_types)
    return loaded._replace(
        rows=loaded.rows.select(*LINEAGE_COLUMNS, *typed_columns).toDF(
            *_output_column_names(names)
        )
    )


def read_csv_numbers(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    max_record_lines: int = MAX_RECORD_LINES,
) -> LoadedCsv:
    """Load ``columns`` as doubles; only these columns are validated as finite numbers.

    A header is valid if it contains each requested column exactly once. Other columns are ignored.
    """
    records_df = read_records(spark, folder, max_record_lines)
    headers_df, max_fields = _parse_headers(records_df)
    is_valid_header = F.size(F.concat("absent", "repeated")) == 0
    positions_df = _locate_columns(
        headers_df, [name.lower() for name in columns], is_valid_header
    )
    values = [F.col(name) for name in _placeholder_column_names(len(columns))]
    invalid_columns = (
        F.when(value.isNotNull() & ~csv_text.is_number(value), name)
        for value, name in zip(values, columns)
    )
    reason = F.coalesce("reason", F.when(F.col("bad_column").isNotNull(), "bad_value"))
    numeric_values = (
        F.when(F.col("reason").isNull(), value.cast("double")) for value in values
    )
    validated_df = (
        _split(records_df, positions_df, max_fields, len(columns))
        .withColumn("bad_column", F.coalesce(*invalid_columns))
        .withColumn("reason", reason)
        .withColumns(dict(zip(_placeholder_column_names(len(columns)), numeric_values)))
    )
    loaded = _build_loaded_csv(validated_df, len(columns))
    return loaded._replace(rows=loaded.rows.toDF(*LINEAGE_COLUMNS, *columns))


def _parse_headers(records_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each file's header ``names`` (null if malformed) and the maximum field count."""
    headers_df = records_df.filter("line_no = 1").withColumn(
        "width", csv_text.count_fields(F.col("text"))
    )
    headers_df, metrics = materialise_with_metrics(headers_df, width=F.max("width"))
    max_fields = metrics["width"] or 1
    fields = F.slice(
        csv_text.quoted_fields(F.col("text"), F.col("width"), max_fields), 1, "width"
    )
    names = F.transform(
        fields,
        lambda name, i: F.coalesce(
            F.lower(name), F.concat_ws("_", F.lit("column"), i + 1)
        ),
    )
    return headers_df.select("file_name", names.alias("names")), max_fields


def _locate_columns(
    headers_df: DataFrame, columns: Sequence[str], is_valid_header: Column
) -> DataFrame:
    positions_df = headers_df.withColumns(
        csv_text.locate_columns(F.col("names"), columns)
    )
    return positions_df.withColumn(
        "good_header", is_valid_header.eqNullSafe(True)
    ).drop("names")


def _split(
    records_df: DataFrame, headers_df: DataFrame, max_fields: int, n_columns: int
) -> DataFrame:
    """Parse data records that match their header and set a rejection ``reason`` on the rest."""
    text, n_fields = F.col("text"), F.col("n_fields")
    reason = (
        F.when(~F.col("is_data"), None)
        .when(~F.col("good_header"), "bad_header")
        .when(F.col("unclosed"), "unclosed_quote")
        .when(n_fields.isNull(), "bad_quote")
        .when(n_fields != F.col("width"), "field_count")
    )
    is_valid = F.col("is_data") & F.col("reason").isNull()
    values = {
        name: F.expr(f"nullif(get(fields, places[{i}]), '{csv_text.NULL_MARKS[1]}')")
        for i, name in enumerate(_placeholder_column_names(n_columns))
    }
    return (
        join_lookup(records_df, headers_df, ["file_name"])
        .withColumn("is_data", (F.col("line_no") > 1) & text.rlike(r"\S"))
        .withColumn("n_fields", csv_text.count_fields(text))
        .withColumns({"reason": reason, "bad_column": F.lit(None).cast("string")})
        .withColumn(
            "fields",
            csv_text.quoted_fields(F.when(is_valid, text), n_fields, max_fields),
        )
        .withColumns(values)
    )


def _build_loaded_csv(parsed_df: DataFrame, n_columns: int) -> LoadedCsv:
    is_rejected = F.col("reason").isNotNull()
    value_columns = _placeholder_column_names(n_columns)
    header_columns = ["good_header", "absent", "repeated"]
    error_columns = ["reason", "n_fields", "bad_column"]
    text = F.when(is_rejected, F.regexp_replace("text", r"\r\z", "")).alias("line_text")
    n_lines = F.size(F.split("text", "\n")).alias("n_lines")
    is_loaded = (F.col("is_data") & ~is_rejected).alias("loaded")
    records_df = materialise(
        parsed_df.select(
            *LINEAGE_COLUMNS,
            *header_columns,
            *error_columns,
            text,
            n_lines,
            is_loaded,
            *value_columns,
        )
    )
    files_df = records_df.groupBy("file_name", *header_columns).agg(
        (F.sum("n_lines") - 1).alias("n_lines"), F.count_if("loaded").alias("n_loaded")
    )
    rejected_df = records_df.filter(is_rejected).select(
        "file_name", "line_no", *error_columns, "line_text"
    )
    return LoadedCsv(
        records_df.filter("loaded").select(*LINEAGE_COLUMNS, *value_columns),
        files_df,
        rejected_df,
    )


def _placeholder_column_names(n_columns: int) -> list[str]:
    """Return safe placeholder names, since source column names can be arbitrary strings."""
    return [f"value_{i}" for i in range(n_columns)]


def _output_column_names(names: Sequence[str]) -> list[str]:
    def resolve_collision(name: str) -> str:
        candidate = name
        while candidate in LINEAGE_COLUMNS or (
            candidate != name and candidate in names
        ):
            candidate += "_"
        return candidate

    return [*LINEAGE_COLUMNS, *map(resolve_collision, names)]
