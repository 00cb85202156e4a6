"""Spark session setup, size thresholds for plan selection, and concurrent job submission."""

from __future__ import annotations

import contextvars
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended options. The library works with any session."""
    merged_options = {**SESSION_OPTIONS, **(options or {})}
    return (
        SparkSession.builder.appName("ledgerline")
        .config(map=merged_options)
        .getOrCreate()
    )


@contextmanager
def override_session_options(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden in the Spark configuration.

    Limits determine which execution plan is used. They never change an exact result.
    """

    option: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective limit for this session."""
        return int(spark.conf.get(self.option, str(self.default)))


# Maximum measured size of a broadcast table, in uncompressed bytes.
BROADCAST_BYTES = Limit("spark.ledgerline.broadcastBytes", 64 * 1024 * 1024)
# Maximum rows per group that a single task sorts or holds in memory.
GROUP_ROWS = Limit("spark.ledgerline.groupRows", 1_000_000)
# Maximum number of vectors that a task loads into one matrix.
VECTOR_BLOCK_ROWS = Limit("spark.ledgerline.vectorBlockRows", 16_384)
# Maximum delivered file size. One task loads the entire file, so reading a larger one is an error.
WHOLE_FILE_BYTES = Limit("spark.ledgerline.wholeFileBytes", 256 * 1024 * 1024)
# Maximum rows per file in a keyed table, which bounds the rows rewritten by one restatement.
FILE_ROWS = Limit("spark.ledgerline.fileRows", 250_000)
# Maximum records that a backfill or rebuild processes before checkpointing its progress.
REPLAY_RECORDS = Limit("spark.ledgerline.replayRecords", 100_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to finish before returning or raising. Actions inherit the caller's job
    group, so cancelling that group cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
