"""Broadcast a tokenizer to the Python workers and cache it there."""

from __future__ import annotations

import gc
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class WorkerCachedBroadcast(Generic[T]):
    """A broadcast variable serialized with cloudpickle, so the value's code ships with it.

    Each worker deserializes the value once and reuses it across tasks, including any cached state.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._shared = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._shared.value
        if "value" not in cache:
            # Free state cached by a previous job's value, which a reference cycle keeps alive.
            gc.collect()
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]
