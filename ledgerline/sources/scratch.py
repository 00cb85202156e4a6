"""Intermediate results, written as Parquet under the cluster's ``spark.checkpoint.dir``.

A written table cuts the lineage, survives the loss of any executor, supports column pruning and
tells the optimizer its true size.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.files import TemporaryFolder

T = TypeVar("T")

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage.

    It is deleted when the enclosing `scratch_scope` exits or, outside any scope, when Spark exits.
    """
    folder = _current_scope.get() or _get_session_folder(spark, _get_shared_root(spark))
    return f"{folder.uri}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results written inside the block.

    Used by jobs and micro-batches so that a long-lived session does not fill the disk.
    """
    folder = TemporaryFolder(spark, _get_shared_root(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def session_cached_property(build: Callable[[Any], T]) -> functools.cached_property[T]:
    """Create a cached property whose scratch data outlives the scope of its first access."""

    @functools.wraps(build)
    def build_outside_scope(instance: Any) -> T:
        token = _current_scope.set(None)
        try:
            return build(instance)
        finally:
            _current_scope.reset(token)

    return functools.cached_property(build_outside_scope)


def store(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` as Parquet with the given writer `options` and read the result back."""
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `rows`, collecting the row ``count`` and other integer metrics during the write.

    An aggregate over no rows is reported as 0.
    """
    metrics = {"count": F.count("*"), **metrics}
    observation = Observation()
    stored_df = store(
        rows.observe(observation, *[m.alias(name) for name, m in metrics.items()])
    )
    metric_values = observation.get
    return stored_df, {name: metric_values.get(name) or 0 for name in metrics}


class RollingCheckpoint:
    """Checkpoint storage for loops in which each DataFrame is derived from the previous one.

    Only the latest checkpoint is retained, so at most two exist at any time.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._parent = scratch_path(spark, "relay")
        self._held: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and delete the previous checkpoint, invalidating its DataFrame."""
        folder = TemporaryFolder(self._spark, self._parent)
        rows.write.parquet(f"{folder.uri}/rows")
        if self._held:
            self._held.remove()
        self._held = folder
        return self._spark.read.schema(rows.schema).parquet(f"{folder.uri}/rows")


@functools.cache
def _get_session_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
