"""Filter a large table by a set of keys without shuffling the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from ledgerline.operators.joins import Lookup
from ledgerline.operators.sizing import is_small
from ledgerline.runtime import BROADCAST_BYTES
from ledgerline.sources.scratch import store

# Key sets up to this size are pushed down to the scan, where Parquet statistics and Bloom filters
# skip row groups that contain none of the keys.
SMALL_KEY_SET_SIZE = 256
# The prefilter is a blocked Bloom filter of 64-bit words. Each key sets five bits in one word,
# selected by its hash at these bit offsets. Four keys per word gives about 0.5% false positives.
HASH_BIT_OFFSETS = (34, 40, 46, 52, 58)
KEYS_PER_WORD = 4
MIN_FILTER_WORDS = 4096
BROADCAST_WORD_BYTES = 16
# Approximate number of times a merge broadcasts its keys or their Bloom filter through the driver.
# Every broadcast counts toward the size limit.
SENDS = 4


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet options for an adaptively sized Bloom filter on `column` in each row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.0001",
        f"parquet.bloom.filter.candidates.number#{column}": "8",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


class KeySet:
    """The non-null `key` values of `rows`. Materialize `rows` first, as it is read repeatedly."""

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self.key = list(key)
        self._keys = Lookup(rows.select(*key), key, SENDS)

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is in the set (semi join)."""
        prefiltered = self.sieved(rows)
        # Detecting hot keys on the prefiltered rows would broadcast the Bloom filter again.
        return self._keys.onto(
            prefiltered, spread_by=rows.columns, how="left_semi", like=rows
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the `rows` whose key is not in the set (anti join).

        If the set is too large to broadcast, `rows` is read twice and only rows that pass the Bloom
        filter are shuffled. The rest keep their order, so a rewritten file stays clustered.
        """
        anti_join = partial(
            self._keys.onto, spread_by=rows.columns, how="left_anti", like=rows
        )
        if self._keys.fits_broadcast or is_small(rows):
            return anti_join(rows)
        candidates, unmatched = self.split(rows)
        return unmatched.unionByName(anti_join(candidates))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches, without a shuffle.

        Rows with the same key always end up in the same output.
        """
        if is_small(self._keys.table) and self._keys.fits_broadcast:
            join_with_keys = partial(self._keys.onto, rows, spread_by=rows.columns)
            return join_with_keys(how="left_semi"), join_with_keys(how="left_anti")
        return self._against_sieve(rows, "left_semi"), self._against_sieve(
            rows, "left_anti"
        )

    def sieved(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` for the join in `within`.

        Small key sets are pushed down to the scan. Other broadcastable sets need no prefilter, and
        larger ones use a Bloom filter whose size is bounded by `BROADCAST_BYTES`.
        """
        if is_small(rows):
            return rows
        if self._listed is not None:
            return rows.filter(self._listed)
        if self._keys.fits_broadcast:
            return rows
        return self._against_sieve(rows, "left_semi")

    def _against_sieve(self, rows: DataFrame, how: str) -> DataFrame:
        bloom_filter, word_index, bitmask = self._sieve
        might_contain = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.col("_bits")) == bitmask
        )
        return rows.join(F.broadcast(bloom_filter), might_contain, how)

    @cached_property
    def _listed(self) -> Column | None:
        keys = self._keys.table.take(SMALL_KEY_SET_SIZE + 1)
        if len(keys) > SMALL_KEY_SET_SIZE:
            return None
        predicates = [
            F.col(field.name).isin({key[field.name] for key in keys})
            for field in self._keys.table.schema
            if isinstance(field.dataType, (IntegralType, StringType))
        ]
        return (
            reduce(lambda acc, predicate: acc & predicate, predicates)
            if predicates
            else None
        )

    @cached_property
    def _sieve(self) -> tuple[DataFrame, Column, Column]:
        keys = self._keys.table
        max_words = BROADCAST_BYTES.of(keys.sparkSession) // (
            BROADCAST_WORD_BYTES * SENDS
        )
        num_words = max(MIN_FILTER_WORDS, min(max_words, keys.count() // KEYS_PER_WORD))
        key_hash = F.xxhash64(
            *[F.col(name).try_cast(dtype) for name, dtype in keys.dtypes]
        )
        bit_positions = [
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in HASH_BIT_OFFSETS
        ]
        bits = [
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ]
        word_index = F.pmod(key_hash, F.lit(num_words))
        bitmask = reduce(lambda a, b: a.bitwiseOR(b), bits)
        bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        return store(bloom_filter), word_index, bitmask
