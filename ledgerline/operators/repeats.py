"""Resolve rows with duplicate keys without shuffling the rows whose keys are unique."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.sizing import is_small
from ledgerline.sources.scratch import store

Transform = Callable[[DataFrame], DataFrame]


def identity(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged."""
    return rows


def transform_duplicate_keys(
    rows: DataFrame,
    key: Column,
    resolve_duplicates: Transform,
    transform_unique: Transform,
) -> DataFrame:
    """Compute ``resolve_duplicates(rows)``, using a fast path for rows with unique keys.

    `rows` should be materialized. `resolve_duplicates` must process each `key` value independently,
    and `transform_unique` must produce the same result for rows with unique keys. For large tables,
    only key hashes are shuffled to find duplicates, and few unique rows reach `resolve_duplicates`.
    """
    if is_small(rows):
        return resolve_duplicates(rows)
    hashed = rows.withColumn("_key_hash", F.xxhash64(key))
    duplicate_keys = KeySet(
        store(hashed.groupBy("_key_hash").count().filter("count > 1")), ["_key_hash"]
    )
    possible_duplicates, unique_rows = duplicate_keys.split(hashed)
    resolved = resolve_duplicates(possible_duplicates.drop("_key_hash"))
    return transform_unique(unique_rows).select(resolved.columns).union(resolved)
