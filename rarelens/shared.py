"""Broadcast this package's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class CloudpickleBroadcast(Generic[T]):
    """A broadcast variable that serialises class definitions with its value, like task closures."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._original = value
        self._broadcast = spark.sparkContext.broadcast(_CloudpickleWrapper(value))

    def __getstate__(self) -> dict:
        return {"_original": None, "_broadcast": self._broadcast}

    @property
    def value(self) -> T:
        return self._broadcast.value if self._original is None else self._original


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
