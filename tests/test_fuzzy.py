"""Test that the similarity join returns the same pairs as a brute-force comparison."""

import random
import string
from difflib import SequenceMatcher
from unittest.mock import patch

import numpy as np
import pytest

from ledgerline.operators import fuzzy
from ledgerline.operators.fuzzy import FuzzyIndex


def create_forms_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "form string")


def add_typos(rng, word, alphabet):
    for _ in range(rng.randrange(1 + len(word) // 3)):
        pos = rng.choice([0, rng.randrange(len(word) + 1)])
        word = (
            word[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + word[pos + rng.randrange(2) :]
        )
    return word


def brute_force_matches(probes, entries, threshold):
    matchers = [
        SequenceMatcher(None, probe, entry, autojunk=False)
        for probe in set(probes)
        for entry in entries
    ]
    candidates = [
        matcher
        for matcher in matchers
        if matcher.real_quick_ratio() >= threshold <= matcher.quick_ratio()
    ]
    return sorted(
        (matcher.a, matcher.b, matcher.ratio())
        for matcher in candidates
        if matcher.ratio() >= threshold
    )


@pytest.mark.parametrize(
    ("threshold", "layout"),
    [
        (0.7, (3, 3)),
        (0.8, (3, 0)),
        (0.8, (1, 2)),
        (0.9, (4, 0)),
        (0.9, (0, 4)),
        (1.0, (2, 2)),
    ],
)
def test_matches_brute_force_across_string_lengths(
    spark, monkeypatch, threshold, layout
):
    monkeypatch.setattr(fuzzy, "DEFAULT_LAYOUT", layout)
    rng, alphabet = random.Random(3), "abcdefgh1qé"
    entries = sorted(
        {
            "".join(rng.choices(alphabet, k=size))
            for size in [*range(1, 56), *range(1, 30), 230] * 2
        }
    )
    probes = [add_typos(rng, entry, alphabet) for entry in entries for _ in range(3)]
    probes += [
        entry[offset:]
        for entry in entries
        for offset in (len(entry) * 2 // 11, len(entry) // 3)
    ]
    probes += [
        "z" * pad + entry
        for entry in entries
        for pad in (len(entry) * 2 // 9, len(entry) // 2)
    ]
    matches_df = FuzzyIndex(create_forms_df(spark, entries), "form").matches(
        create_forms_df(spark, [*probes, None, ""]), threshold
    )
    assert sorted(map(tuple, matches_df.collect())) == brute_force_matches(
        probes, entries, threshold
    )


def test_long_names_produce_far_fewer_candidates_than_cross_join(spark):
    rng = random.Random(4)
    alphabet = string.ascii_lowercase
    entries = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(250)
    ]
    probes = [
        add_typos(rng, add_typos(rng, entry, alphabet), alphabet) for entry in entries
    ]
    index = FuzzyIndex(create_forms_df(spark, entries), "form")
    with patch.object(fuzzy, "grams", wraps=fuzzy.grams) as grams_spy:
        matches_df = index.matches(create_forms_df(spark, probes), 0.8)
    assert sorted(map(tuple, matches_df.collect())) == brute_force_matches(
        probes, entries, 0.8
    )

    probe_grams_df, entry_grams_df = (
        fuzzy.grams(*call.args) for call in grams_spy.call_args_list
    )
    related_df = spark.createDataFrame(
        zip(probes, entries), "probe string, entry string"
    )
    related_df = related_df.selectExpr(
        "xxhash64(probe) AS probe", "xxhash64(entry) AS entry"
    )
    collisions_df = probe_grams_df.join(entry_grams_df, "signature").join(
        related_df, related_df.columns, "left_anti"
    )
    assert collisions_df.count() < len(probes) * len(entries) / 25


def test_join_size_scales_linearly_for_long_names_with_common_word(spark):
    rng = random.Random(7)
    alphabet = string.ascii_lowercase
    join_counts = []
    for count in (500, 2000):
        stems = [
            "".join(rng.choices(alphabet, k=rng.randint(32, 44))) for _ in range(count)
        ]
        entries = [f"{stem[:12]}international{stem[12:]}" for stem in stems]
        probes = [add_typos(rng, entry, alphabet) for entry in entries]
        index = FuzzyIndex(create_forms_df(spark, entries), "form")
        original_join = FuzzyIndex._join
        with patch.object(
            FuzzyIndex, "_join", autospec=True, side_effect=original_join
        ) as join_spy:
            matches_df = index.matches(create_forms_df(spark, probes), 0.9)
        join_counts.append(original_join(*join_spy.call_args.args).count())
    assert join_counts[1] < 5 * join_counts[0]

    # Prefilter on shared character counts (ignoring order), an upper bound on matching characters.
    char_counts = np.array(
        [[entry.count(letter) for letter in alphabet] for entry in entries]
    )
    expected = []
    for probe in set(probes):
        overlap = np.minimum(
            char_counts, [probe.count(letter) for letter in alphabet]
        ).sum(axis=1)
        candidate_indices = np.flatnonzero(
            20 * overlap >= 9 * (char_counts.sum(axis=1) + len(probe))
        )
        expected += brute_force_matches(
            [probe], [entries[i] for i in candidate_indices], 0.9
        )
    assert sorted(map(tuple, matches_df.collect())) == sorted(expected) != []


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9])
def test_maximum_ngram_pruning_preserves_all_matches(spark, monkeypatch, threshold):
    monkeypatch.setattr(fuzzy, "COMMON_GRAM", 0)
    rng, alphabet = random.Random(8), "abcdefgh1qé"
    entries = ["".join(rng.choices(alphabet, k=size)) for size in range(18, 70)]
    probes = [add_typos(rng, entry, alphabet) for entry in entries * 3]
    probes += [
        entry[offset:]
        for entry in entries
        for offset in (len(entry) * 2 // 11, len(entry) // 3)
    ]
    matches_df = FuzzyIndex(create_forms_df(spark, entries), "form").matches(
        create_forms_df(spark, probes), threshold
    )
    assert sorted(map(tuple, matches_df.collect())) == brute_force_matches(
        probes, entries, threshold
    )


def test_finds_all_matches_for_names_with_common_prefix(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(fuzzy, "CROWDED_PROBES", 10)
    monkeypatch.setattr(fuzzy, "LAYOUT_SAMPLE", 50)
    rng, alphabet = random.Random(5), "abcdefghijkl"
    entries = sorted(
        {
            prefix + "".join(rng.choices(alphabet, k=7))
            for prefix in ["international", ""] * 60
        }
    )
    probes = [add_typos(rng, entry, alphabet) for entry in entries]
    matches_df = FuzzyIndex(create_forms_df(spark, entries), "form").matches(
        create_forms_df(spark, probes), 0.9
    )
    assert sorted(map(tuple, matches_df.collect())) == brute_force_matches(
        probes, entries, 0.9
    )


@pytest.mark.parametrize(
    ("pattern", "varying_end"), [("international{}", 1), ("{}holdings", 0)]
)
def test_signature_layout_avoids_common_prefix_or_suffix(pattern, varying_end):
    rng = random.Random(6)
    stems = ["".join(rng.choices("abcdefghijkl", k=8)) for _ in range(900)]
    layout = fuzzy.choose_signature_layout(
        [*map(pattern.format, stems[:300]), *stems[300:]], count=10**6
    )
    assert layout[varying_end] == sum(layout) >= 5


def test_similarity_threshold_is_inclusive(spark):
    matches_df = FuzzyIndex(create_forms_df(spark, ["brumadorex"]), "form").matches(
        create_forms_df(spark, ["brumadoerx", "burmadoerx"]), 0.9
    )
    assert list(map(tuple, matches_df.collect())) == [("brumadoerx", "brumadorex", 0.9)]


def test_empty_index_returns_no_matches_and_rejects_low_threshold(spark):
    index = FuzzyIndex(create_forms_df(spark, []), "form")
    assert index.matches(create_forms_df(spark, ["veltrix"]), 0.9).isEmpty()
    with pytest.raises(ValueError):
        index.matches(create_forms_df(spark, ["veltrix"]), 0.5)
