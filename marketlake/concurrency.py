"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8

T = TypeVar("T")


def run_concurrently(*actions: Callable[[], T]) -> list[T]:
    """Run `actions` concurrently so that a small write doesn't leave the cluster idle.

    All actions finish before the first failure is raised, so no in-flight write can race a rerun.
    """
    inherit_job_group = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
