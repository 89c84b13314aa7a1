"""Helpers for creating a Spark session and running independent steps on it in parallel."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs here are chains of short steps; these three settings reduce per-step planning and compilation overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so wide tables run faster when Spark splits the generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
MAX_PARALLEL_STEPS = 12


def build_session(
    name: str = "prepwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(name).config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_max_tasks(df: DataFrame) -> int:
    """Estimate the maximum task count for ``df`` without running it: the larger of shuffle and total scan tasks."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf.stats().sizeInBytes() for leaf in map(leaves.apply, range(leaves.size()))
    )
    n_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    n_bytes += len(df._jdf.inputFiles()) * sql_conf.filesOpenCostInBytes()
    return max(
        sql_conf.numShufflePartitions(),
        math.ceil(n_bytes / sql_conf.filesMaxPartitionBytes()),
    )


def get_merge_level_sizes(n_tasks: int, fan_in: int) -> list[int]:
    """Return the task count at each level of a tree reduction of ``n_tasks`` results, excluding the leaves and root."""
    level_sizes = []
    while n_tasks > fan_in:
        n_tasks = math.ceil(n_tasks / fan_in)
        level_sizes.append(n_tasks)
    return level_sizes


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    Blocks in different threads may exit in any order. The most recent active override takes precedence,
    and the last block to exit restores the original value.
    """
    # Keep the original value and active overrides on the session. Module state would be serialised into tasks.
    lock, value_stack = vars(spark).setdefault(f"_held:{name}", (threading.Lock(), {}))
    token = object()
    with lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        value_stack.setdefault(None, previous_value)
        value_stack[token] = value
    try:
        yield
    finally:
        with lock:
            del value_stack[token]
            spark.conf.set(
                name,
                (
                    value_stack.pop(None)
                    if len(value_stack) == 1
                    else next(reversed(value_stack.values()))
                ),
            )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that submit Spark jobs concurrently, and return their results in order.

    This keeps the cluster busy while a step waits for straggler tasks. Every step inherits the
    calling thread's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
