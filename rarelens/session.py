"""Spark session setup with the configuration that the jobs are tuned for."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Static settings that cannot be changed after the application starts.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A job runs a few hundred small stages; the default cache size would recompile many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loopback TCP to the Python workers can stall on some kernels when the buffers fill in both
    # directions.
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

# Streaming queries keep state for every payment, which does not fit in the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Limit the bytes in flight between an executor and its Python workers, regardless of row width.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

SKEW_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

DEFAULT_CONF = {"spark.sql.session.timeZone": "UTC"} | SKEW_JOIN_CONF | STATE_STORE_CONF


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def apply_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` to the session without overriding keys that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_session(app_name: str = "rarelens") -> SparkSession:
    """Get or create a session, using ``DEFAULT_CONF`` for keys not set by ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONF).getOrCreate()
    )
    apply_conf_defaults(spark, DEFAULT_CONF)
    if is_local_mode(spark):
        apply_conf_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently so that their small stages share the cluster."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]
