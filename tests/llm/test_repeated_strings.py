"""Test repeated string removal against brute force, and the BWT merge against a full suffix sort."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import bwt, queries
from ledgerline.llm.bwt import merge_transforms, suffix_array
from ledgerline.llm.repeated_strings import ROUTE_PIECES, remove_repeated_strings
from ledgerline.runtime import GROUP_ROWS, override_session_options
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    read_table,
)
from tests.support import to_dicts


def brute_force_remove_repeats(texts, length):
    """Map each distinct text to its removed spans and remaining bytes."""

    def sliding_windows(encoded):
        return (
            encoded[offset : offset + length]
            for offset in range(len(encoded) - length + 1)
        )

    counts = Counter(
        hash(window)
        for text in texts
        for window in sliding_windows((text or "").encode())
    )
    results = {}
    for text in set(texts):
        encoded = (text or "").encode()
        repeat_mask = bytearray(len(encoded))
        for offset, window in enumerate(sliding_windows(encoded)):
            if counts[hash(window)] > 1:
                repeat_mask[offset : offset + length] = b"x" * length
        remaining = b"".join(
            encoded[slice(*gap.span())] for gap in re.finditer(b"\0+", repeat_mask)
        )
        results[text] = (
            [run.span() for run in re.finditer(b"x+", repeat_mask)],
            remaining,
        )
    return results


def make_edge_case_rows(length):
    rng = random.Random(length)

    def random_chars(count):
        return "".join(rng.choices("ab\0", k=count))

    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 25_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "z" * length,
        "y" * (length + 1),
        "ha " * 900,
        long_text,
    ]
    texts += [long_text[-900:-300], passage[:150], passage[150:], random_chars(3000)]
    texts += [
        f"{generate_text(rng, 9)}{'éè'[i % 2]}{passage}{generate_text(rng, 40)}"
        for i in range(40)
    ]
    for size in range(length - 3, length + 12):
        repeated_text = random_chars(size)
        texts += [
            f"{random_chars(size % 9)}<{repeated_text}>{random_chars(30)}",
            f"{random_chars(50)}[{repeated_text}",
        ]
    duplicate_row = (None, generate_text(rng, 60))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (0, generate_text(rng, 60)),
    ]


def test_bwt_merge_matches_full_suffix_sort():
    rng, depth = np.random.default_rng(7), 9
    shards = [
        np.append(rng.integers(0, 2, size), 2 + i)
        for i, size in enumerate((300, 0, 170))
    ]
    transforms = [shard[suffix_array(shard) - 1] for shard in shards]
    interleave, lcp = merge_transforms(transforms, depth)
    suffixes = sorted(
        (tuple(np.resize(np.roll(shard, -offset), depth)), shard_id)
        for shard_id, shard in enumerate(shards)
        for offset in range(len(shard))
    )
    assert list(interleave) == [shard_id for _, shard_id in suffixes]
    prefix_lengths = [
        len(os.path.commonprefix([a, b]))
        for (a, _), (b, _) in zip(suffixes, suffixes[1:])
    ]
    assert list(lcp) == [0, *prefix_lengths]


@pytest.mark.parametrize(
    "length, most_rows", [(200, 10**6), (200, 3), (100, 10**6), (21, 10**6)]
)
def test_edge_case_rows_match_brute_force(spark, length, most_rows):
    rows = make_edge_case_rows(length)
    expected = brute_force_remove_repeats([text for _, text in rows], length)
    with override_session_options(
        spark, {ROUTE_PIECES.option: most_rows, GROUP_ROWS.option: most_rows}
    ):
        actual = to_dicts(
            remove_repeated_strings(
                create_documents_df(spark, rows, "kept_bytes"), length
            )
        )
    assert len(actual) == len(rows)
    assert_columns_preserved(actual)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        assert (spans, row["kept_bytes"]) == expected[row["text"]]


def test_repeat_detection_requires_bwt_merge(spark, monkeypatch):
    def concatenate_transforms(transforms, depth):
        interleave = np.repeat(
            np.arange(len(transforms)), [len(transform) for transform in transforms]
        )
        return interleave, np.zeros(len(interleave), int)

    text = generate_text(random.Random(2), 300)
    docs_df = create_documents_df(
        spark, enumerate([text, text, text, f"Quoted: {text[500:1100]}"])
    )
    assert (
        remove_repeated_strings(docs_df).filter("size(removed_spans) = 1").count() == 4
    )
    monkeypatch.setattr(bwt, "merge_transforms", concatenate_transforms)
    assert remove_repeated_strings(docs_df).filter("size(removed_spans) > 0").isEmpty()


def test_full_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(data_dir, "documents")
    expected = brute_force_remove_repeats([doc["text"] for doc in docs], 200)
    actual = {
        row[0]: row[1:]
        for row in queries.repeated_string_removal(spark, data_dir).collect()
    }
    for doc in docs:
        (spans, remaining), size = expected[doc["text"]], len(doc["text"].encode())
        digest = hashlib.sha256(remaining).hexdigest()
        assert actual[doc["doc_id"]] == (
            size,
            size - len(remaining),
            len(spans),
            digest,
        )
