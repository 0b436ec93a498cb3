"""Readers for the payment tables, each a file or directory at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.layout import PAYMENTS

FEATURES_DDL = ", ".join(f"{name} double" for name in PAYMENTS.features)

SCHEMAS = {
    "card_txns": f"txn_id bigint, merchant_id bigint, {FEATURES_DDL}, class int",
    "txn_csv_lines": "file_name string, line_no bigint, line_text string",
    "txn_feed": f"txn_id bigint, merchant_id bigint, {FEATURES_DDL}, received_at timestamp",
    "label_reports": "report_id bigint, txn_id bigint, reported_at timestamp, class int",
    "score_log": "txn_id bigint, scorer string, prob double",
    "model_terms": "model_name string, term string, estimate double",
    "what_if_requests": "request_id bigint, model_name string, var_name string, set_value double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Approximate input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes(spark)
    )
    # The file source needs a directory or glob; the braces form a glob that also matches a file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
