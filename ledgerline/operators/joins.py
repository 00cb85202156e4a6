"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.sizing import hot_groups, is_small, total_bytes
from ledgerline.runtime import BROADCAST_BYTES, get_shuffle_partitions
from ledgerline.sources.scratch import store, store_with_metrics


class Lookup:
    """A lookup table with few rows per key, sized once and joined to any number of large tables.

    It is broadcast if Spark knows it is small, or if its materialized size is within
    `BROADCAST_BYTES`. Otherwise it uses a shuffle join, salting the hot keys of the large side. For
    a table that is joined repeatedly, set `num_broadcasts` to count every broadcast toward the limit.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], num_broadcasts: int = 1
    ) -> None:
        self.keys = list(keys)
        self.table = table
        self.fits_broadcast = is_small(table)
        if not self.fits_broadcast:
            self.table, metrics = store_with_metrics(table, bytes=total_bytes(table))
            self.fits_broadcast = num_broadcasts * metrics[
                "bytes"
            ] <= BROADCAST_BYTES.of(table.sparkSession)

    def onto(
        self,
        rows: DataFrame,
        *,
        spread_by: Sequence[str],
        how: str = "left",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup table to `rows`.

        The `spread_by` columns determine the salt and should distinguish rows that share a key.
        If given, `like` is scanned for hot keys instead of `rows`. It should be cheaper to read and
        contain at least the same keys.
        """
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), self.keys, how)
        is_hot = hot_groups(rows if like is None else like, self.keys)
        return salted_join(
            rows, self.table, self.keys, hot=is_hot, spread_by=spread_by, how=how
        )


def join_similar_sized(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join like `Lookup.onto`, for cases where `rows` is not much larger than `table`.

    A broadcast goes through the driver and would save little, so it is used only if the table
    passes `is_small`.
    """
    if is_small(table):
        return rows.join(F.broadcast(table), list(keys), how)
    rows = store(rows)
    return salted_join(
        rows, table, keys, hot=hot_groups(rows, keys), spread_by=spread_by, how=how
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    hot: Column | None,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the `hot` keys of `rows` across all partitions.

    Only the hot keys of `table` are replicated. The salt is a deterministic hash of the `spread_by`
    columns, so a retried task sends each row to the same partition.
    """
    if hot is None:
        return rows.join(table, list(keys), how)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salt = F.when(
        hot, F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    ).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(hot, num_salts - 1).otherwise(0))
    return (
        rows.withColumn("_salt", salt)
        .join(table.withColumn("_salt", F.explode(salt_values)), [*keys, "_salt"], how)
        .drop("_salt")
    )
