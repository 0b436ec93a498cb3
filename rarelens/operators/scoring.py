"""Score rows from model coefficients. All operations are stateless and support streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.functions.columns import (
    all_finite,
    as_column,
    nested_literal,
    finite_or_null,
    is_missing,
    probability,
    quoted,
    valid_probability,
)

# The intercept, then one slope per feature.
Coefficients = Sequence[float]


def _linear_predictor(features: Sequence[str], terms: Sequence[str]) -> Column:
    intercept, *slopes = terms
    products = (
        f"{slope} * {quoted(name)}"
        for slope, name in zip(slopes, features, strict=True)
    )
    # Terms that overflow in opposite directions sum to NaN, which becomes a null score.
    return F.expr(f"nanvl({' + '.join([intercept, *products])}, NULL)")


def logit(features: Sequence[str], coefficients: Coefficients) -> Column:
    """Return the log-odds, assuming all features are finite."""
    return _linear_predictor(features, [f"{float(value)!r}D" for value in coefficients])


def score(
    df: DataFrame, features: Sequence[str], coefficients: Coefficients
) -> DataFrame:
    """Add ``logit``, ``odds`` and ``prob``; they are null unless all features are finite."""
    scored = df.withColumn(
        "logit", F.when(all_finite(features), logit(features, coefficients))
    )
    return scored.withColumns({"odds": F.exp("logit"), "prob": probability("logit")})


def score_models(
    df: DataFrame,
    features: Sequence[str],
    models: Sequence[Coefficients],
    keep: Sequence[str],
) -> DataFrame:
    """Score complete rows with several models in one scan.

    Returns the ``keep`` columns with ``model`` (an index into ``models``), ``logit`` and ``prob``.
    Coefficients are passed as data, so the generated code is the same small loop for any models.
    """
    terms = [f"_b{i}" for i in range(len(features) + 1)]
    records = [
        {"model": index, **dict(zip(terms, map(float, coefficients), strict=True))}
        for index, coefficients in enumerate(models)
    ]
    fields = ", ".join(f"{term}: double" for term in terms)
    return (
        df.select(
            "*",
            F.inline(nested_literal(records, f"array<struct<model: int, {fields}>>")),
        )
        .select(*keep, "model", _linear_predictor(features, terms).alias("logit"))
        .withColumn("prob", probability("logit"))
    )


def lookup_by_model(values: Sequence, data_type: str) -> Column:
    """Look up a per-model value, such as the model name, by each row's ``model`` index."""
    return F.get(nested_literal(list(values), f"array<{data_type}>"), F.col("model"))


def score_named_models(
    df: DataFrame,
    features: Sequence[str],
    models: Mapping[str, Coefficients],
    keep: Sequence[str],
) -> DataFrame:
    """Score like ``score_models``, but with ``model_name`` and null scores for incomplete rows."""
    flagged = df.withColumn("_complete", all_finite(features))
    scored = score_models(
        flagged, features, list(models.values()), [*keep, "_complete"]
    )
    return scored.select(
        lookup_by_model(list(models), "string").alias("model_name"),
        *keep,
        *(
            F.when(F.col("_complete"), F.col(name)).alias(name)
            for name in ("logit", "prob")
        ),
    )


def score_quality_aggregates(prob: Column | str = "prob") -> list[Column]:
    """Return aggregates for missing and saturated scores, which indicate separation or overflow."""
    valid_prob = valid_probability(prob)
    return [
        F.count_if(valid_prob.isNull()).alias("n_missing"),
        F.count_if(as_column(prob) == 0).alias("n_zero"),
        F.count_if(as_column(prob) == 1).alias("n_one"),
        F.avg(valid_prob).alias("mean_prob"),
    ]


def compute_score_diagnostics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's score count and mean, and how many scores are missing, 0 or 1."""
    return scored.groupBy(*by).agg(
        F.count("*").alias("n_scores"), *score_quality_aggregates()
    )


def find_suspect_scores(scored: DataFrame) -> DataFrame:
    """Return rows whose ``prob`` is not strictly between 0 and 1, with the ``kind`` of issue."""
    prob = F.col("prob")
    kind = (
        F.when(is_missing(prob), "missing")
        .when(prob == 0, "zero")
        .when(prob == 1, "one")
        .otherwise("out_of_range")
    )
    suspect = scored.filter(is_missing(prob) | (prob <= 0) | (prob >= 1))
    return suspect.withColumns({"kind": kind, "prob": finite_or_null(prob)})
