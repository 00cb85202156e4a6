"""Test benchmark decontamination using synthetic questions."""

import math
import random
import re
from collections import defaultdict
from itertools import groupby, product

from ledgerline.llm import decontamination, queries
from ledgerline.llm.decontamination import drop_contaminated, flag_contamination
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    read_table,
    table,
)
from tests.support import to_dicts

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and {} walks {} {} to the river. "
    "How much further does {} walk than {} if {} never stops?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "km", "Ben", 5, "km", "Ben", "Ada", "Ben"
)
RENAMED_QUESTION = QUESTION_TEMPLATE.format(
    "Zoë", "1,200.5", "feet", "Kim", "nine", "feet", "Kim", "Zoë", "Kim"
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Zoë", 4, "feet", "Kim", 7, "hours", "Lee", "Max", "Sam"
)
SHORT_QUESTION = "which river flows through the capital"
MARY, JOHN = "Mary Ann", "John Smith"
MULTIWORD_SLOT_QUESTION = QUESTION_TEMPLATE.format(
    MARY, "two hundred", "km", JOHN, 5, "km", JOHN, MARY, JOHN
)
CHINESE_QUESTION = "小明有三个苹果，他又买了五个，请问他现在一共有多少个苹果？"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (9, ORIGINAL_QUESTION),
    (8, SHORT_QUESTION),
    (1, "name the largest moon"),
    (2, None),
    (3, ""),
]
BENCHMARK_ITEMS += [(4, CHINESE_QUESTION), (5, "zyzzyva")]
BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_flags_copies_and_reparameterised_questions(spark, any_limits):
    filler = generate_text(random.Random(5), 40_000)
    expected = {
        f"Before. {ORIGINAL_QUESTION} After.": ([7], False),
        f"“{ORIGINAL_QUESTION.upper()}”": ([7], False),
        ORIGINAL_QUESTION.lower().replace(" ", " | "): ([7], False),
        f"{filler} {RENAMED_QUESTION}": ([7], True),
        f"{SHORT_QUESTION}? {ORIGINAL_QUESTION} " * 20: ([7, 8], False),
        " ".join(ORIGINAL_QUESTION.split()[:13]): ([7], False),
        " ".join(ORIGINAL_QUESTION.split()[:12]): ([], False),
        " ".join(ORIGINAL_QUESTION.split()[12:20]): ([], False),
        INCONSISTENT_QUESTION: ([], False),
        f"Quiz: {MULTIWORD_SLOT_QUESTION}": ([7], True),
        f"第一题：{CHINESE_QUESTION}答案是八": ([4], False),
        "Now name the largest moon, or a zyzzyva!": ([1, 5], False),
        "name the largest planet": ([], False),
        "to the market": ([], False),
        "": ([], False),
        None: ([], False),
    }
    rows = [*enumerate(expected), *[(None, text) for text in [*expected] * 2]]
    docs = create_documents_df(spark, rows, "item_ids")
    actual = to_dicts(
        flag_contamination(docs, table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA))
    )
    assert len(actual) == len(rows)
    assert_columns_preserved(actual)
    for row in actual:
        assert (row["item_ids"], row["reparameterised"]) == expected[row["text"]]
        assert (
            row["contaminated"] == bool(row["item_ids"]) == (row["matched_words"] > 0)
        )


def test_drop_contaminated_handles_null_item_id_and_empty_benchmark(spark):
    docs = create_documents_df(spark, [(1, RENAMED_QUESTION), (1, "clean"), (2, None)])
    clean_df = drop_contaminated(
        docs, table(spark, [(None, ORIGINAL_QUESTION)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns and {
        row["text"] for row in to_dicts(clean_df)
    } == {"clean", None}
    assert drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)).count() == 3


def test_full_corpus_matches_substring_search(spark, data_dir):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = {
        item["item_id"]: normalise(item["text"])
        for item in read_table(data_dir, "benchmark")
    }
    texts = {
        doc["doc_id"]: normalise(doc["text"])
        for doc in read_table(data_dir, "documents")
    }
    actual = to_dicts(queries.benchmark_contamination(spark, data_dir))
    assert len(actual) == len(texts) and any(row["contaminated"] for row in actual)
    for row in actual:
        assert row["item_ids"] == [
            i for i in sorted(items) if items[i] in texts[row["doc_id"]]
        ]


SLOT_VALUES = {
    "name": ["Ada", "Ben", "Zoë", "Kim", "Mary Ann", "John Smith"],
    "number": ["3", "17", "1,200.5", "nine", "two hundred", "64"],
    "unit": ["km", "feet", "hours", "litres", "kg", "euros"],
}
SLOT_TYPE_BY_WORD = {
    word: kind
    for kind, values in SLOT_VALUES.items()
    for word in " ".join(values).split()
}


def build_token_windows(text, as_template):
    """Yield sliding windows of eight tokens, each token being (slot type, value, word positions)."""
    words = [
        (SLOT_TYPE_BY_WORD.get(word), word, pos)
        for pos, word in enumerate(text.split())
    ]
    runs = groupby(
        words, lambda word: word[0] in ("name", "number") and as_template and word[0]
    )
    runs = [
        part
        for slot, run in runs
        for part in ([[*run]] if slot else [[entry] for entry in run])
    ]
    tokens = [
        (kinds[0], tuple(sorted(values)), positions)
        for kinds, values, positions in (zip(*r) for r in runs)
    ]
    for start in range(len(tokens) - 7):
        window = tokens[start : start + 8]
        if not as_template or sum(kind is None for kind, _, _ in window) >= 3:
            yield start, [
                as_template and kind or value for kind, value, _ in window
            ], window


def count_covered_words(text, item):
    """Count the item's words covered by consistent alignments, comparing all window pairs."""
    alignments = defaultdict(list)
    for as_template in (False, True):
        window_pairs = product(
            build_token_windows(item, as_template),
            build_token_windows(text, as_template),
        )
        for (item_start, item_key, item_window), (
            doc_start,
            doc_key,
            doc_window,
        ) in window_pairs:
            if item_key == doc_key:
                alignments[as_template, doc_start - item_start] += zip(
                    item_window, doc_window
                )
    covered = set()
    for aligned in alignments.values():
        bindings = {
            (item_token[1], doc_token[1])
            for item_token, doc_token in aligned
            if item_token[0]
        }
        if all(5 * len(set(side)) >= 4 * len(bindings) for side in zip(*bindings)):
            covered.update(pos for item_token, _ in aligned for pos in item_token[2])
    return len(covered)


def test_template_matching_agrees_with_brute_force(spark):
    rng = random.Random(14)
    slots = list(product(SLOT_VALUES, range(3)))
    templates = [
        [
            rng.choice(slots) if rng.random() < 0.4 else f"{generate_text(rng, 1)}x"
            for _ in range(length)
        ]
        for length in (12, 15, 18, 22, 26, 34)
    ]

    def fill_template(template, noise_rate):
        sampled = {kind: rng.sample(values, 3) for kind, values in SLOT_VALUES.items()}
        for part in template:
            if part in slots:
                kind, index = part
                part = (
                    rng.choice(SLOT_VALUES[kind])
                    if rng.random() < noise_rate
                    else sampled[kind][index]
                )
            yield part

    def generate_excerpt():
        words = list(fill_template(rng.choice(templates), rng.choice([0, 0.2, 0.8])))
        words.insert(rng.randrange(2 * len(words)), "aside")
        return " ".join(words[rng.choice([0, 0, 2, 6]) :])

    items = [" ".join(fill_template(template, 0)) for template in templates]
    texts = [f"{generate_excerpt()} and {generate_excerpt()}" for _ in range(120)]
    benchmark = table(spark, enumerate(items), BENCHMARK_SCHEMA)
    actual = to_dicts(
        flag_contamination(create_documents_df(spark, enumerate(texts)), benchmark)
    )
    assert 15 < sum(row["contaminated"] for row in actual) < 110
    thresholds = [math.ceil(min(13, 0.8 * len(item.split()))) for item in items]
    for row in actual:
        coverage = enumerate(count_covered_words(row["text"], item) for item in items)
        matches = {
            item_id: count
            for item_id, count in coverage
            if count >= thresholds[item_id]
        }
        assert row["item_ids"] == list(matches)
        assert row["matched_words"] == max(matches.values(), default=0)


def test_shared_prefix_generates_no_candidates_but_counts_towards_overlap(
    spark, monkeypatch
):
    rng = random.Random(12)
    prefix = "which of the following statements is true about the given"
    suffixes = [generate_text(rng, 12).split() for _ in range(200)]
    items = [
        (item_id, " ".join([prefix, *suffix]))
        for item_id, suffix in enumerate(suffixes)
    ]
    texts = [f"{prefix} {generate_text(rng, 12)}" for _ in range(200)]
    texts += [" ".join([prefix, *suffixes[7][:count]]) for count in (2, 3)]
    hit_counts = []
    original_alignments = decontamination._alignments

    def spy_alignments(hits):
        hit_counts.append(hits.count())
        return original_alignments(hits)

    monkeypatch.setattr(decontamination, "_alignments", spy_alignments)
    benchmark = table(spark, items, queries.BENCHMARK.schema)
    flagged_df = flag_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark
    )
    contaminated_df = flagged_df.filter("contaminated").select(
        "doc_id", "item_ids", "matched_words"
    )
    assert contaminated_df.collect() == [(201, [7], 13)]
    assert hit_counts[0] < len(texts)


def test_ignores_long_shared_prefix_and_deduplicates_items_by_template(
    spark, monkeypatch
):
    rng = random.Random(13)
    prefix = generate_text(rng, 17)
    items = [f"{prefix} {generate_text(rng, 12)}" for _ in range(150)]
    items += [ORIGINAL_QUESTION.replace("3", str(number)) for number in range(150)]
    texts = [
        f"{prefix} {item.split()[17]} {generate_text(rng, 11)}" for item in items[:150]
    ]
    pair_counts = []
    original_alignments = decontamination._alignments

    def spy_alignments(hits):
        pair_counts.append(hits.select("doc", "item").distinct().count())
        return original_alignments(hits)

    monkeypatch.setattr(decontamination, "_alignments", spy_alignments)
    docs = create_documents_df(spark, enumerate([*texts, items[9], RENAMED_QUESTION]))
    benchmark = table(spark, enumerate(items), BENCHMARK_SCHEMA)
    contaminated_df = flag_contamination(docs, benchmark).filter("contaminated")
    assert sorted(contaminated_df.select("doc_id", "item_ids").collect()) == [
        (150, [9]),
        (151, [150]),
    ]
    assert pair_counts[0] <= docs.count()
