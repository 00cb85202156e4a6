"""Tests for shard assignment and for the balance and stability of its lookup table."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import queries
from ledgerline.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.support import assert_columns_preserved, create_documents_df, read_table
from tests.support import to_dicts, get_physical_plan


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(build_lookup_table(range(100)))
    assert (
        len(slot_counts) == 100
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )


def test_removing_shard_reassigns_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})
    assert sum(old != new for old, new in zip(before, after) if old != 17) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([1], 9), (range(8), 7), ([1], 2**31 - 1)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, slots)


def test_assigns_shards_without_shuffle_and_writes_all_rows(spark, tmp_path):
    rows = [(i, "copy") for i in range(2000)] + [
        (None, None),
        (None, ""),
        (1, "x" * 10**6),
    ] * 2
    sharded_df = assign_shards(
        create_documents_df(spark, rows, "shard"), range(4), slots=401
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(sharded_df, "simple")
    actual = to_dicts(sharded_df.withColumn("hash", F.xxhash64("doc_id", "text")))
    shard_by_slot = build_lookup_table(range(4), 401)
    assert len(actual) == len(rows) and all(
        r["shard"] == shard_by_slot[r["hash"] % 401] for r in actual
    )
    assert_columns_preserved(actual)

    shard_sizes = dict(write_shards(sharded_df, str(tmp_path / "shards")).collect())
    assert (
        shard_sizes == Counter(row["shard"] for row in actual)
        and min(shard_sizes.values()) > 420
    )
    assert write_shards(sharded_df.limit(0), str(tmp_path / "none")).isEmpty()


def test_full_corpus_matches_reference_lookup_table(spark, data_dir):
    num_slots, shard_by_slot = 65_537, {}
    preferred_slots = [
        xxhash.xxh64_intdigest(b"%d" % shard, 1) % num_slots for shard in range(256)
    ]
    for i in range(num_slots):
        shard = i % 256
        stride = xxhash.xxh64_intdigest(b"%d" % shard, 2) % (num_slots - 1) + 1
        while preferred_slots[shard] in shard_by_slot:
            preferred_slots[shard] = (preferred_slots[shard] + stride) % num_slots
        shard_by_slot[preferred_slots[shard]] = shard

    def compute_slot(doc):
        # Spark seeds the first column's hash with 42 and each later column's with the previous hash.
        seed = xxhash.xxh64_intdigest(
            doc["doc_id"].to_bytes(8, "little", signed=True), 42
        )
        digest = xxhash.xxh64_digest(doc["text"].encode(), seed)
        return int.from_bytes(digest, "big", signed=True) % num_slots

    assignments = (
        queries.document_shards(spark, data_dir).select("doc_id", "shard").collect()
    )
    assert dict(assignments) == {
        d["doc_id"]: shard_by_slot[compute_slot(d)]
        for d in read_table(data_dir, "documents")
    }
