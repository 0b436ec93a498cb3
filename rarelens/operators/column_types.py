"""Type inference for string columns, based on all of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.functions import csv_text
from rarelens.functions.columns import as_column

INFERRED_TYPES = ("bigint", "double", "boolean", "date", "timestamp")

# Patterns for ISO 8601 dates and times, and for non-finite doubles.
_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
_NOT_FINITE = r"\A(NaN|[+-]?Inf(inity)?)\z"

_BIT = {name: 1 << i for i, name in enumerate(INFERRED_TYPES)}

# Maps a type bitmask to a pattern for numbers that are too short to overflow those types.
_SURE_TO_FIT = {
    _BIT["bigint"] | _BIT["double"]: r"-?+[0-9]{1,18}+",
    _BIT["double"]: r"-?+[0-9]{1,99}+\.?+[0-9]{0,99}+(?:[eE][+-]?+[0-9]{1,2}+)?+",
}

# Size of the initial sample, used to determine which other rows could still rule out a type.
FIRST_ROWS = 1000


def infer_types(
    df: DataFrame, columns: Sequence[str], types: Sequence[str] = INFERRED_TYPES
) -> list[str]:
    """Return, per column, the first of ``types`` valid for all non-null values, or ``string``.

    Each value is mapped to a bitmask of its compatible types, and one scan combines the masks with
    a bitwise AND, so the result does not depend on row order or file layout. For columns that the
    initial sample narrows to numeric types, a single regex validates a row's values together, and
    only rows that fail it are checked value by value.
    """
    if unsupported := set(types) - set(INFERRED_TYPES):
        raise ValueError(
            f"cannot infer {sorted(unsupported)}; choose from {INFERRED_TYPES}"
        )
    if not columns:
        return []
    cols = dict(enumerate(map(as_column, columns)))
    sample_masks = _compute_type_bitmasks(df.limit(FIRST_ROWS), F.array(*cols.values()))
    masks = {i: sample_masks.get(i, -1) for i in cols}
    # Skip columns with no candidate types left: they are strings regardless of the remaining rows.
    indices_by_mask = {
        mask: [i for i in cols if masks[i] == mask]
        for mask in set(masks.values()) - {0}
    }
    if indices_by_mask:
        arrays_to_check = (
            _values_needing_type_check([cols[i] for i in indices], mask)
            for mask, indices in indices_by_mask.items()
        )
        col_indices = [i for indices in indices_by_mask.values() for i in indices]
        for pos, mask in _compute_type_bitmasks(df, *arrays_to_check).items():
            masks[col_indices[pos]] &= mask
    return [
        next((name for name in types if masks[i] & _BIT[name]), "string") for i in cols
    ]


def _values_needing_type_check(values: Sequence[Column], mask: int) -> Column:
    """Return the values as an array, nulled out if all match the fast-path regex for ``mask``."""
    if mask not in _SURE_TO_FIT:
        return F.array(*values)
    # Matching an exact field count rejects values that contain a comma.
    joined = F.concat_ws(
        ",", *(F.coalesce(value, F.lit("0")) for value in values), F.lit("")
    )
    all_match = joined.rlike(rf"\A(?:{_SURE_TO_FIT[mask]},){{{len(values)}}}+\z")
    nulls = F.array_repeat(F.lit(None).cast("string"), len(values))
    return F.when(all_match, nulls).otherwise(F.array(*values))


def _compute_type_bitmasks(df: DataFrame, *arrays: Column) -> dict[int, int]:
    """Return a type bitmask for each position in the concatenated ``arrays``.

    A type's bit is set if all non-null values at that position are valid for the type.
    """
    type_bits, value = _BIT, F.col("col")
    can_cast = {name: value.try_cast(name).isNotNull() for name in INFERRED_TYPES}
    mask = (
        F.when(
            csv_text.is_integer(value) & can_cast["bigint"],
            type_bits["bigint"] | type_bits["double"],
        )
        .when(csv_text.is_number(value) | value.rlike(_NOT_FINITE), type_bits["double"])
        .when(F.lower(value).isin("true", "false"), type_bits["boolean"])
        .when(
            value.rlike(_DATE + r"\z") & can_cast["date"],
            type_bits["date"] | type_bits["timestamp"],
        )
        .when(
            value.rlike(_DATE + _TIME + r"\z") & can_cast["timestamp"],
            type_bits["timestamp"],
        )
        .otherwise(0)
    )
    values_df = df.select(F.posexplode(F.concat(*arrays))).filter(value.isNotNull())
    return dict(values_df.groupBy("pos").agg(F.bit_and(mask)).collect())
