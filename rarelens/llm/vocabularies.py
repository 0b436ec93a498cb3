"""Read tokenizer files once on the driver and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_FILE_BYTES = 64 * 2**20


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | Path) -> bytes:
    """Read a tokenizer file as bytes, raising ``ValueError`` if it exceeds ``MAX_FILE_BYTES``."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast:
    return spark.sparkContext.broadcast(read_tokenizer(path))
