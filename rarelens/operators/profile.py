"""Data profiling: column statistics and class balance."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from rarelens.frames import create_local_dataframe, rescanned
from rarelens.functions import moments
from rarelens.functions.columns import (
    nested_literal,
    finite_or_null,
    is_finite,
    is_missing,
    quoted,
    share,
    vector,
)
from rarelens.operators.quantiles import unpivot_to_series, find_quantiles


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Apply the same aggregates of ``value`` to many numeric columns in one pass.

    The result has one row per group and column, with its ``column_name`` and 1-based ``position``.
    The columns are unpivoted during the scan rather than aggregated separately: hundreds of
    aggregates would generate a method too long for the JVM to compile.
    """
    unpivoted = df.select("*", F.posexplode(vector(columns)).alias("_index", "_value"))
    return (
        unpivoted.withColumn("value", F.col("_value"))
        .groupBy(*by, "_index")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            *by,
            F.get(
                nested_literal(list(columns), "array<string>"), F.col("_index")
            ).alias("column_name"),
            (F.col("_index") + 1).alias("position"),
            *aggregates,
        )
    )


def profile_table(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str | Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Return each column's ``data_type``, ``n_rows``, ``n_missing`` and ``n_infinite``.

    Columns may be of any type and are all profiled in one scan. Null and NaN count as missing.
    Numeric columns get a ``mean``, which is null if any value is missing or infinite so that the
    average does not mask bad data. The first row by ``order_by`` provides ``first_value`` for
    finite numbers and ``first_text`` for all but floating-point types, with timestamps in UTC.
    ``distinct`` adds the exact ``n_distinct`` of the non-missing values, which requires shuffling
    each task's distinct values.
    """
    types = [field.dataType for field in df.selectExpr(*map(quoted, columns)).schema]
    exprs = [
        _build_value_exprs(quoted(name), data_type)
        for name, data_type in zip(columns, types)
    ]
    column_metadata = create_local_dataframe(
        df.sparkSession,
        [
            (
                i,
                name,
                i + 1,
                data_type.simpleString(),
                isinstance(data_type, NumericType),
            )
            for i, (name, data_type) in enumerate(zip(columns, types))
        ],
        "pos int, column_name string, position int, data_type string, numeric boolean",
    )
    first_row = _get_first_row(
        df, [order_by] if isinstance(order_by, str) else order_by
    )
    first_values = _unpivot(first_row, exprs, [expr.text for expr in exprs]).select(
        "pos",
        finite_or_null("value").alias("first_value"),
        F.col("text").alias("first_text"),
    )
    # Both broadcast tables have one row per column, or none if the input is empty.
    profile = column_metadata.join(
        F.broadcast(_measure(df, exprs, distinct)), "pos", "left"
    )
    profile = profile.join(F.broadcast(first_values), "pos", "left")
    numeric_stats = {
        name: F.when(F.col("numeric"), F.col(name)) for name in ("mean", "first_value")
    }
    count_columns = [name for name in profile.columns if name.startswith("n_")]
    return (
        profile.withColumns(numeric_stats)
        .fillna(0, count_columns)
        .drop("pos", "numeric")
    )


class _ValueExprs(NamedTuple):
    """SQL expressions that represent a value of any type as a ``number`` and as ``text``.

    ``number`` is missing when the value is. ``detail`` distinguishes values that map to the same
    number.
    """

    number: str
    text: str = "string(NULL)"
    detail: str = "string(NULL)"


def _build_value_exprs(name: str, data_type: DataType) -> _ValueExprs:
    def build_integral_exprs(expr: str, text: str) -> _ValueExprs:
        detail = f"if(abs(double({expr})) < {2**53}, NULL, string({expr}))"
        return _ValueExprs(f"double({expr})", text, detail)

    if isinstance(data_type, (FloatType, DoubleType)):
        return _ValueExprs(f"double({name})")
    if isinstance(data_type, (IntegralType, BooleanType)):
        return build_integral_exprs(name, f"string({name})")
    if isinstance(data_type, TimestampType):
        micros = f"unix_micros({name})"
        utc_text = (
            f"string(timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01'))"
        )
        fraction = f"lpad(string(pmod({micros}, 1000000)), 6, '0')"
        return build_integral_exprs(
            micros, f"substring_index({utc_text}, '.', 1) || '.' || {fraction}"
        )
    if isinstance(data_type, DecimalType):
        return _ValueExprs(f"double({name})", f"string({name})", f"string({name})")
    is_nested = isinstance(data_type, (ArrayType, MapType, StructType))
    format_fn = (
        "to_json" if is_nested else "hex" if data_type == BinaryType() else "string"
    )
    return _ValueExprs(
        f"if({name} IS NULL, NULL, 0D)", f"{format_fn}({name})", f"{format_fn}({name})"
    )


def _unpivot(
    df: DataFrame, exprs: Sequence[_ValueExprs], text_exprs: Sequence[str]
) -> DataFrame:
    """Return one row per value, with its column index ``pos``, numeric ``value`` and ``text``."""
    explode_expr = (
        f"posexplode(array({', '.join(expr.number for expr in exprs)})) AS (pos, value)"
    )
    unpivoted = df.selectExpr(explode_expr, f"array({', '.join(text_exprs)}) AS texts")
    return unpivoted.selectExpr("pos", "value", "texts[pos] AS text")


def _measure(df: DataFrame, exprs: Sequence[_ValueExprs], distinct: bool) -> DataFrame:
    values, count = _unpivot(df, exprs, [expr.detail for expr in exprs]), F.lit(1)
    if distinct:
        values, count = values.groupBy("pos", "value", "text").count(), F.col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    aggregates = [
        F.sum(count).alias("n_rows"),
        count_where(is_missing("value")).alias("n_missing"),
        count_where(F.abs("value") == math.inf).alias("n_infinite"),
        *([F.count_if(~is_missing("value")).alias("n_distinct")] if distinct else []),
        F.when(F.every(is_finite("value")), moments.mean("value", count)).alias("mean"),
    ]
    return values.groupBy("pos").agg(*aggregates)


def _get_first_row(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the first row by ``order_by``, with nulls last.

    Filtering on the minimum sort key avoids a second scan of all the columns.
    """
    sort_keys = [F.col(quoted(name)) for name in order_by]
    candidates = df.filter(
        sort_keys[0].eqNullSafe(df.agg(F.min(sort_keys[0])).scalar())
    )
    return candidates.orderBy(*map(F.asc_nulls_last, sort_keys)).limit(1)


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, sample variance and range of each column's finite values."""
    value = finite_or_null("value")
    return aggregate_per_column(
        df,
        columns,
        by,
        n_values=F.count(value),
        mean=moments.mean(value),
        variance=moments.variance(value),
        min_value=F.min(value),
        max_value=F.max(value),
    )


def collect_column_stats(df: DataFrame, columns: Sequence[str]) -> list[Row]:
    """Collect each column's ``n``, ``mean`` and sample standard ``deviation``.

    Values must be finite. Returns an empty list if the input has no rows.
    """
    needs_scaling = moments.needs_scaling("value")
    for mean_fn, stddev_fn in (F.avg, F.stddev_samp), (moments.mean, moments.deviation):
        aggregates = {
            "n": F.count("*"),
            "mean": mean_fn("value"),
            "deviation": stddev_fn("value"),
        }
        stats = aggregate_per_column(
            df, columns, **aggregates, unsafe=needs_scaling
        ).collect()
        if not any(row.unsafe for row in stats):
            break
    return sorted(stats, key=lambda row: row.position)


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute exact interpolated quantiles of each column's finite values.

    The result has one column per quantile level.
    """
    with rescanned(df.selectExpr(*map(quoted, columns)), df.count()) as selected:
        quantiles_by_series = find_quantiles(
            unpivot_to_series(selected, columns), list(levels.values())
        )

    def get_result(series: int) -> tuple:
        if series not in quantiles_by_series:
            return (0, *[None] * len(levels))
        return (
            quantiles_by_series[series].n,
            *(q.value for q in quantiles_by_series[series].quantiles),
        )

    schema = "column_name string, n_values bigint, " + ", ".join(
        f"{q} double" for q in levels
    )
    results = [(name, *get_result(series)) for series, name in enumerate(columns)]
    return create_local_dataframe(df.sparkSession, results, schema)


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column's finite values.

    Uses mergeable sketches built in a single pass.
    """
    levels = nested_literal([pct / 100 for pct in range(1, 100)], "array<double>")
    # Merging sketches adds some error, so build them at twice the requested accuracy.
    sketch = F.percentile_approx(finite_or_null("value"), levels, int(2 / rank_error))
    return (
        aggregate_per_column(
            df, columns, by, n_values=F.count_if(is_finite("value")), sketch=sketch
        )
        .select("*", F.posexplode("sketch").alias("index", "quantile_value"))
        .select(
            *by,
            "column_name",
            (F.col("index") + 1).alias("pct"),
            "n_values",
            "quantile_value",
        )
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the count ``n`` and ``share`` of each class, and the ``odds`` of classes 0 and 1."""
    counts = df.groupBy(label).agg(F.count("*").alias("n"))
    is_positive = F.col(label) == 1
    is_negative = F.col(label) == 0
    totals = F.struct(
        F.sum("n").alias("rows"),
        F.sum(F.when(is_positive, F.col("n"))).alias("positives"),
        F.sum(F.when(is_negative, F.col("n"))).alias("negatives"),
    )
    n_other = F.when(is_positive, F.col("_all.negatives")).when(
        is_negative, F.col("_all.positives")
    )
    return counts.withColumn("_all", counts.agg(totals).scalar()).select(
        label,
        "n",
        share("n", F.col("_all.rows")).alias("share"),
        share("n", n_other).alias("odds"),
    )


def compute_class_balance_by(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's positive rate and its share of all labelled rows and all positives."""
    counts = (
        df.filter(F.col(label).isin(0, 1))
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(label) == 1).alias("n_positives"),
        )
    )
    totals = F.struct(
        F.sum("n_rows").alias("rows"), F.sum("n_positives").alias("positives")
    )
    return counts.withColumn("_all", counts.agg(totals).scalar()).select(
        *counts.columns,
        share("n_positives", "n_rows").alias("positive_rate"),
        share("n_rows", F.col("_all.rows")).alias("row_share"),
        share("n_positives", F.col("_all.positives")).alias("positive_share"),
    )
