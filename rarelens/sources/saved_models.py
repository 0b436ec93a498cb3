"""Load and validate models saved as a table of ``(model_name, term, estimate)``.

A model is valid if its terms exactly match the intercept and feature names, and every estimate is
finite.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarelens.errors import InvalidModelError
from rarelens.frames import iter_row_batches, create_local_dataframe, union_all
from rarelens.functions.columns import nested_literal, is_finite
from rarelens.layout import INTERCEPT

log = logging.getLogger(__name__)

TERMS_SCHEMA = "model_name string, term string, estimate double"

# Number of models batched into one query plan and scored in a single scan.
MODELS_PER_SCAN = 256

Models = dict[str, list[float]]


def validate_models(terms_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each model's ``valid`` flag and either its ``problem`` or ordered ``coefficients``."""
    expected_terms = nested_literal([INTERCEPT, *features], "array<string>")
    position = F.col("place")
    known_term = F.when(position > 0, F.struct("place", "term", "estimate"))
    models_df = (
        terms_df.withColumn(
            "place",
            F.coalesce(F.array_position(expected_terms, F.col("term")), F.lit(0)),
        )
        .groupBy("model_name")
        .agg(
            F.sort_array(F.collect_set(known_term)).alias("known"),
            F.count_if(position == 0).alias("n_unknown_terms"),
            F.count_if(~is_finite("estimate")).alias("n_bad_estimates"),
        )
        .withColumn(
            "n_absent_terms",
            F.size(F.array_except(expected_terms, "known.term")).cast("long"),
        )
    )
    error_conditions = {
        "absent terms": F.col("n_absent_terms") > 0,
        "unknown terms": F.col("n_unknown_terms") > 0,
        "repeated terms": F.size("known") > F.size(F.array_distinct("known.term")),
        "estimates not finite": F.col("n_bad_estimates") > 0,
    }
    error_message = F.concat_ws(
        "; ",
        *(
            F.when(condition, message)
            for message, condition in error_conditions.items()
        ),
    )
    return models_df.select(
        "model_name",
        (error_message == "").alias("valid"),
        F.when(error_message != "", error_message).alias("problem"),
        "n_absent_terms",
        "n_unknown_terms",
        "n_bad_estimates",
        F.when(error_message == "", F.col("known.estimate")).alias("coefficients"),
    )


def get_valid_models(terms_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``model_name`` and ``coefficients`` of each valid model."""
    return (
        validate_models(terms_df, features)
        .filter("valid")
        .select("model_name", "coefficients")
    )


def load_model(terms_df: DataFrame, features: Sequence[str], name: str) -> list[float]:
    """Load a model's coefficients, raising ``InvalidModelError`` if it is missing or invalid."""
    rows = validate_models(
        terms_df.filter(F.col("model_name") == name), features
    ).collect()
    if not rows or not rows[0].valid:
        raise InvalidModelError(
            f"model {name!r}: {rows[0].problem if rows else 'not found'}"
        )
    return rows[0].coefficients


def load_models(terms_df: DataFrame, features: Sequence[str]) -> Models:
    """Collect all valid models by name for jobs that need them at once, logging invalid ones."""
    if not (
        models := _filter_valid_models(validate_models(terms_df, features).collect())
    ):
        raise InvalidModelError("there is no valid model")
    return dict(sorted(models.items()))


def _filter_valid_models(checked: Sequence[Row]) -> Models:
    for model in checked:
        if not model.valid:
            log.warning("model %r is left out: %s", model.model_name, model.problem)
    return {model.model_name: model.coefficients for model in checked if model.valid}


def run_on_valid_models(
    terms_df: DataFrame, features: Sequence[str], job: Callable[[Models], DataFrame]
) -> DataFrame:
    """Run ``job`` on valid models in batches of up to ``MODELS_PER_SCAN`` and union the results.

    Invalid models are skipped and logged with the reason.
    """
    batches = map(
        _filter_valid_models,
        iter_row_batches(validate_models(terms_df, features), MODELS_PER_SCAN),
    )
    results = [job(models) for models in batches if models]
    if not results:
        raise InvalidModelError("there is no valid model")
    return union_all(results)


def average_model_coefficients(
    terms_df: DataFrame, features: Sequence[str]
) -> list[float]:
    """Average the valid models' coefficients, which is equivalent to averaging their logits."""
    means = (
        get_valid_models(terms_df, features)
        .select(F.posexplode("coefficients").alias("place", "estimate"))
        .groupBy("place")
        .avg("estimate")
        .collect()
    )
    if not means:
        raise InvalidModelError("there is no valid model")
    return [estimate for _, estimate in sorted(means)]


def model_terms(
    spark: SparkSession,
    name: str,
    features: Sequence[str],
    coefficients: Sequence[float],
) -> DataFrame:
    """Convert a model's coefficients to a DataFrame with ``TERMS_SCHEMA``."""
    rows = zip(itertools.repeat(name), (INTERCEPT, *features), coefficients)
    return create_local_dataframe(spark, rows, TERMS_SCHEMA)
