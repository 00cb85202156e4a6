"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts therefore
differ by at most one, and adding or removing a shard reassigns few of the other shards' rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Caps the broadcast table at about a million rows of two integers.
MAX_SLOTS = 2**20


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard for each slot. `slots` must be prime, ideally about 100x the shard count."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % d == 0 for d in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shards) <= slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    shard_by_slot = {}
    round_robin = itertools.cycle(
        [(shard, _iter_slot_permutation(shard, slots)) for shard in shards]
    )
    for shard, permutation in itertools.islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key_cols: Sequence[str] = ("doc_id", "text"),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a ``shard`` column based on a hash of `key_cols`, without a shuffle.

    Rows with the same key go to the same shard, and null is treated like any other value. Hashing
    both id and text avoids skew from duplicate texts and from missing ids. Long texts are hashed in
    full, and empty input returns no rows.
    """
    shard_by_slot = pa.array(build_lookup_table(shards, slots), pa.int32())
    lookup = df.sparkSession.createDataFrame(
        pa.table({"slot": range(slots), "shard": shard_by_slot})
    )
    slot = F.pmod(F.xxhash64(*[df[name] for name in key_cols]), F.lit(slots))
    joined = df.join(F.broadcast(lookup), slot == lookup["slot"], "left")
    return joined.select(df.drop("shard")["*"], lookup["shard"])


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new `path` and return ``n_rows`` per shard.

    Large shards are split across multiple write tasks.
    """
    writer = df.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.groupBy("shard").agg(F.count("*").alias("n_rows"))


def _iter_slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Yield each slot exactly once. `slots` is prime, so any stride is coprime to it."""
    shard_key = str(shard).encode()
    offset = xxhash.xxh64_intdigest(shard_key, seed=1) % slots
    stride = xxhash.xxh64_intdigest(shard_key, seed=2) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))
