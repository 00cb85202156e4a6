"""Test the exact Jaccard join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from ledgerline.llm import jaccard_join, queries
from ledgerline.llm.divide_skip import InvertedIndex, merge_skip
from ledgerline.llm.jaccard_join import JaccardJoin, cluster_similar_documents
from ledgerline.llm.statements import SIMILAR_DOCUMENTS_SQL
from tests.llm.support import (
    create_documents_df,
    generate_words,
    generate_text,
    read_table,
)


def brute_force_jaccard_join(rows, percent=80):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append(
            {
                tuple(words[i : i + 5])
                for i in range(max(len(words) - 4, len(words) > 0))
            }
        )
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b)):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), label, shingles in zip(rows, labels, sets):
        ids = [row[0] for row, other_label in zip(rows, labels) if other_label == label]
        yield doc_id, len(shingles), min({*ids} - {None}, default=None), len(ids)


def apply_random_edits(rng, words, num_edits, replacements):
    words = [*words]
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [rng.choice(replacements)]
    return words


def assert_matches_brute_force(spark, rows, join=JaccardJoin()):
    actual = cluster_similar_documents(
        create_documents_df(spark, rows, "group", "copies"), join
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force_jaccard_join(rows, join.percent)
    )


@pytest.mark.parametrize("threshold", [1, 2, 5, 12, 13])
def test_merge_skip_matches_counter(threshold):
    rng = random.Random(threshold)
    posting_lists = [
        sorted(rng.sample(range(60), rng.choice([1, 5, 58]))) for _ in range(12)
    ]
    counts = sorted(
        Counter(set_id for postings in posting_lists for set_id in postings).items()
    )
    assert list(merge_skip(posting_lists, threshold)) == [
        entry for entry in counts if entry[1] >= threshold
    ]


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_inverted_index_returns_exactly_the_similar_sets(percent):
    rng = random.Random(percent)
    sets = [
        {*rng.sample(range(max_size), rng.randint(max_size // 2, max_size))}
        for max_size in [2, 9, 150] * 40
    ]
    arrays = [np.array([*values]) for values in sets]
    index = InvertedIndex(arrays[20:])
    for query, array in zip(sets, arrays):
        is_similar = [
            100 * len(query & candidate) >= percent * len(query | candidate)
            for candidate in sets[20:]
        ]
        assert (
            index.similar(array, percent).tolist()
            == np.flatnonzero(is_similar).tolist()
        )


def test_edge_cases_and_threshold_boundary(spark):
    rng = random.Random(1)
    words = generate_words(rng, 104)
    long_text = generate_text(rng, 60_000)
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:]), long_text]
    texts += [f"{long_text} and more", "A b", "a\tB\n", "É", "é", "", " \n", None]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (9, ""),
        (1, "other"),
        (None, "a b"),
        (None, "lone"),
    ]
    assert_matches_brute_force(spark, rows)
    assert_matches_brute_force(spark, [])


def test_dense_clusters_and_chains_near_threshold_across_shards(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "CROWDED_BUCKET", 8)
    rng = random.Random(2)
    template, chain, fillers = (generate_words(rng, count) for count in (120, 80, 3))
    texts = [
        apply_random_edits(rng, template, rng.randint(1, 4), fillers)
        for _ in range(200)
    ]
    for _ in range(40):
        texts.append(chain := apply_random_edits(rng, chain, 1, generate_words(rng, 1)))
    texts += [rng.choices("ab", k=rng.randint(5, 60)) for _ in range(80)]
    rng.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts))]
    assert_matches_brute_force(spark, rows, JaccardJoin(shard_sets=7, page_visitors=16))


def test_near_duplicate_cluster_needs_fewer_probes_than_documents(spark, monkeypatch):
    rng = random.Random(3)
    template = generate_words(rng, 150)
    fillers = generate_words(rng, 500)
    rows = [
        (n, " ".join(apply_random_edits(rng, template, min(n, 2), fillers)))
        for n in range(3000)
    ]
    original_search = jaccard_join._searched
    probe_counts = []

    def spy_search(sets, members, probes, join, at_home):
        probe_counts.append(probes.count())
        return original_search(sets, members, probes, join, at_home=at_home)

    monkeypatch.setattr(jaccard_join, "_searched", spy_search)
    result = cluster_similar_documents(create_documents_df(spark, rows)).select(
        "component_id", "class_size"
    )
    assert result.distinct().collect() == [(0, 3000)] and sum(probe_counts) < len(rows)


def test_full_corpus_matches_brute_force_and_duckdb(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(data_dir, "documents")]
    actual = sorted(queries.similar_documents(spark, data_dir).collect())
    assert actual == sorted(brute_force_jaccard_join(rows))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        assert actual == sorted(conn.sql(SIMILAR_DOCUMENTS_SQL).fetchall())
