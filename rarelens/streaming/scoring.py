"""Streaming jobs that score a feed with saved models and monitor hourly score metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarelens.layout import Layout
from rarelens.operators.scoring import score, score_named_models
from rarelens.sources.saved_models import load_model, load_models
from rarelens.sources.stored import StoredTable
from rarelens.streaming import sinks

_HOURLY_SCHEMA = (
    "model_name string, event_hour bigint, n_payments bigint, n_unscored bigint, "
    "mean_prob double, max_logit double"
)


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id. Rows that share an id must be duplicates.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key would go to one
    task. To limit skew, each Arrow batch is deduplicated first; only the ids are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    return stream_df.filter(
        is_first_in_batch.asNondeterministic()(id_column)
    ).dropDuplicates([id_column])


def scores(spark: SparkSession, output: str, schema: str | None = None) -> StoredTable:
    """Return the table that ``start_scoring`` appends to."""
    return StoredTable(spark, f"{output}/scores", schema=schema)


def start_scoring(
    feed_df: DataFrame,
    layout: Layout,
    terms_df: DataFrame,
    model_name: str,
    output: str,
    passthrough_columns: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append each id's ``logit`` and ``prob`` exactly once. Fail fast if the model is invalid."""
    coefficients = load_model(terms_df, layout.features, model_name)
    table = scores(feed_df.sparkSession, output)
    # Score first so that deduplication shuffles only the narrow result.
    scored_df = score(feed_df, layout.features, coefficients).select(
        layout.id, *passthrough_columns, "logit", "prob"
    )
    deduplicated_df = deduplicate_stream(scored_df, layout.id)
    return sinks.for_each_batch(
        deduplicated_df,
        output,
        lambda df, batch_id: sinks.upsert(df, batch_id, table),
        every,
    )


def get_hourly_scores(spark: SparkSession, output: str) -> StoredTable:
    """Return the table maintained by ``start_score_monitor``."""
    return StoredTable(
        spark, f"{output}/hourly", ["model_name", "event_hour"], _HOURLY_SCHEMA
    )


def start_score_monitor(
    feed_df: DataFrame,
    layout: Layout,
    terms_df: DataFrame,
    output: str,
    event_time_column: str = "time",
    every: str | None = None,
) -> StreamingQuery:
    """Track each valid model's mean probability and unscored row count per event-time hour.

    ``event_time_column`` is in seconds. Rows with a missing or invalid event time are grouped under
    a null hour, and late rows update the stored aggregate for their own hour.
    """
    hours = F.col(event_time_column) / 3600
    event_hour = F.when((hours >= -(2.0**63)) & (hours < 2.0**63), F.floor(hours))
    events_df = deduplicate_stream(feed_df, layout.id).withColumn(
        "event_hour", event_hour
    )
    models = load_models(terms_df, layout.features)
    scored_df = score_named_models(events_df, layout.features, models, ["event_hour"])
    hourly_df = scored_df.groupBy("model_name", "event_hour").agg(
        F.count("*").alias("n_payments"),
        F.count_if(F.col("logit").isNull()).alias("n_unscored"),
        F.avg("prob").alias("mean_prob"),
        F.max("logit").alias("max_logit"),
    )
    table = get_hourly_scores(feed_df.sparkSession, output)
    return sinks.for_each_batch(
        hourly_df, output, lambda df, batch_id: sinks.upsert(df, batch_id, table), every
    )
