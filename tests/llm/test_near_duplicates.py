"""Test near-duplicate clustering against a brute-force comparison of all pairs."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm import near_duplicates, prefix_filter, queries
from ledgerline.llm.bitmap_filter import build_bitmaps, filter_pairs_by_bitmap
from ledgerline.llm.components import merge_connected_groups
from ledgerline.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ledgerline.llm.prefix_filter import find_cross_group_edges
from ledgerline.llm.shingles import verified
from ledgerline.sources.scratch import store
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_words,
    generate_text,
    read_table,
    table,
)
from tests.support import to_dicts


def get_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_clusters(rows):
    sets = [get_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and labels[i] != labels[j] and 7 * len(a & b) >= 3 * (len(a) + len(b)):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    min_id_by_label = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_id_by_label[label] = min(min_id_by_label.get(label, doc_id), doc_id)
    return Counter(
        (
            doc_id,
            len(shingles),
            min_id_by_label.get(label),
            doc_id == min_id_by_label.get(label),
        )
        for (doc_id, _), shingles, label in zip(rows, sets, labels)
    )


def make_edge_case_rows():
    rng = random.Random(3)
    base, chain, boilerplate = (generate_words(rng, count) for count in (120, 400, 64))
    variants = []
    for _ in range(120):
        edited = list(base)
        for pos in rng.sample(range(len(base)), rng.randint(1, 4)):
            edited[pos] = generate_text(rng, 1)
        variants.append(" ".join(edited))
    boundary_words = generate_words(rng, 104)
    long_text = generate_text(rng, 30_000)
    texts = [
        *variants,
        *[" ".join(chain[start : start + 100]) for start in range(0, 300, 12)],
        *[
            " ".join(boilerplate + generate_words(rng, rng.randint(4, 40)))
            for _ in range(90)
        ],
        *[
            " ".join(boundary_words),
            " ".join(boundary_words[:79]),
            " ".join(boundary_words[26:]),
        ],
        *[long_text, long_text + " end", long_text[:20_000]],
        *[None, None, "", " \t\n", "One two", "one\vTWO ", "É", "é", "a b", "a b"],
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (5, texts[5]),
        (5, "other"),
        (None, variants[0]),
        (None, "alone"),
    ]


def test_edge_cases_match_brute_force(spark, any_limits):
    rows = make_edge_case_rows()
    result = cluster_near_duplicates(create_documents_df(spark, rows))
    assert Counter(map(tuple, result.collect())) == brute_force_clusters(rows)


def test_full_corpus_matches_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(data_dir, "documents")]
    result = queries.near_duplicates(spark, data_dir)
    assert Counter(map(tuple, result.collect())) == brute_force_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(random.Random(4), 60)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_columns_preserved(to_dicts(deduped_df))
    assert sorted(row["doc_id"] for row in to_dicts(deduped_df)) == [2, 4, 5]


def test_connects_dense_cluster_without_comparing_all_pairs(spark):
    rows = [(node, max(node, 199), [*range(40), 1000 + node]) for node in range(400)]
    sets = store(
        table(spark, rows, "node bigint, group bigint, shingles array<bigint>")
    )
    edges = [
        edge for batch in find_cross_group_edges(sets, 75) for edge in batch.collect()
    ]
    assert {a for a, b in edges if b < 200} == set(range(200, 400))
    assert len(edges) < 200 * 30


def generate_templated_documents(count):
    """Fill a template of 16 slots with four choices each, so no document has a rare shingle."""
    rng = random.Random(6)
    clauses = [(generate_text(rng, 12), generate_words(rng, 4)) for _ in range(16)]
    return [
        " ".join(f"{rng.choice(choices)} {text}" for text, choices in clauses)
        for _ in range(count)
    ]


def test_templated_documents_near_threshold_need_few_verifications(
    spark, monkeypatch, record_property
):
    verifications = Counter()

    def spy_verify(pairs, sets, percent):
        verifications.update(map(frozenset, pairs.select("a", "b").collect()))
        return verified(pairs, sets, percent)

    for module in (near_duplicates, prefix_filter):
        monkeypatch.setattr(module, "verified", spy_verify)
    rows = list(enumerate(generate_templated_documents(600)))
    actual = cluster_near_duplicates(create_documents_df(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_clusters(rows)
    assert 30 < sum(row["kept"] for row in actual) < 570
    record_property("verifications", verifications.total())
    assert max(verifications.values()) == 1
    assert len(verifications) < 600 * 599 / 2 / 8


def test_bitmap_filter_keeps_matches_and_prunes_dissimilar_pairs_at_any_width(spark):
    spans = [
        (start * n // 70, n)
        for n in (7, 112, 140, 4000, 4200)
        for start in (0, 10, 12, 40)
    ]
    sets = [set(range(start, start + n)) for start, n in spans]
    shingles_df = table(
        spark, enumerate(map(sorted, sets)), "node bigint, shingles array<bigint>"
    )
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a in range(len(sets))
        for b in range(a)
    }
    pairs = store(table(spark, similarities, "a bigint, b bigint"))
    candidates = set(
        map(
            tuple,
            filter_pairs_by_bitmap(
                pairs, store(build_bitmaps(shingles_df)), 75
            ).collect(),
        )
    )
    assert 0.75 in similarities.values()
    assert candidates >= {
        pair for pair, similarity in similarities.items() if similarity >= 0.75
    }
    assert all(
        similarities[a, b] > 0.72
        for a, b in candidates
        if len(sets[a]) < 2 * len(sets[b])
    )


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [(i, i + 1) for i in range(39)] + [(50, i) for i in range(51, 99)]
    members = spark.range(100).withColumn("group", F.col("id"))
    merged = merge_connected_groups(members, table(spark, edges, "a bigint, b bigint"))
    sizes = Counter(group for _, group in merged.collect())
    assert sorted(sizes.values()) == [1] * 11 + [40, 49]


def test_minhash_false_negative_rate_is_negligible_at_threshold():
    assert MinHash().miss_chance(0.75) < 4e-6
