"""Submit independent Spark actions concurrently so that straggler tasks do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently in the caller's job group and scratch scope, and return their results in order."""
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run ``action`` in a background thread as ``run_together`` does, yield its future and wait for it on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield future
        future.result()
