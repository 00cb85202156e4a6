"""Tests for secret scanning. All credentials here are fake test values."""

import hashlib
import math
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import queries
from ledgerline.llm.secret_scan import (
    bootstrap_samples,
    find_secrets,
    redact_secrets,
    train_secret_model,
)
from tests.llm.support import (
    assert_columns_preserved,
    assert_no_python_udfs,
    create_documents_df,
    read_table,
    table,
)
from tests.support import to_dicts

HEX_DIGEST = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
RANDOM_KEY = "xQ7vK2pZ9mW4hJ8cT3yB6nF1"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]


def find_expected_secrets(text, whole_matches=False):
    findings = [
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        bootstrap_samples(create_documents_df(spark, []), generated=4000)
    )


def test_rules_match_reference_regexes(spark, model):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "AKIA",
        "Z9" * 6,
        "😀",
    ]
    fragments.append(HEX_DIGEST[:16])
    texts = [
        None,
        "",
        f'😀é token = "{HEX_DIGEST}"',
        "token=secret: longenough1",
        "paſſword=longenough1 toKen=longenough1",
        f"AKIA{'A' * 11} AKIA{'A' * 12} {HEX_DIGEST[:31]} {HEX_DIGEST[:32]}",
        f"é passwd: {HEX_DIGEST}\n" * 3000,
        "a" * 300_000,
        *["".join(rng.choices(fragments, k=40)) for _ in range(200)],
    ]
    result_df = find_secrets(
        create_documents_df(spark, [(None, text) for text in texts * 2], "secrets"),
        model,
    )
    assert_no_python_udfs(result_df)
    rows = to_dicts(result_df)
    assert len(rows) == 2 * len(texts)
    assert_columns_preserved(rows)
    for row in rows:
        spans = [
            tuple(secret.values())
            for secret in row["secrets"]
            if secret["kind"] != "random"
        ]
        assert spans == find_expected_secrets(row["text"])


def test_model_flags_unseen_keys_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(alphabets[i % 2], k=rng.randint(24, 60)))
        for i in range(300)
    ]
    identifiers = [
        name for name in dir(F) + dir(spark) + dir(pytest) if len(name) >= 16
    ]
    tokens_df = table(
        spark,
        [(token, token in keys) for token in keys + identifiers],
        "t string, key boolean",
    )
    flagged = model.is_random(F.col("t")).cast("int")
    flag_rates = dict(tokens_df.groupBy("key").agg(F.avg(flagged)).collect())
    assert flag_rates[True] >= 0.98 and flag_rates[False] <= 0.05


def test_score_is_log_likelihood_ratio_of_smoothed_markov_chains(spark):
    samples = {True: ["a9Z/a9", "Zqq9a"], False: ["aqua", "a-a_Z"]}
    rows = [(text, label) for label, texts in samples.items() for text in texts]
    trained_model = train_secret_model(
        table(spark, rows, "sample string, is_secret boolean")
    )

    def log_likelihood(token, texts):
        transitions = [transition for text in texts for transition in pairwise(text)]
        source_chars = [first for first, _ in transitions]
        probs = [
            (transitions.count(t) + 0.5) / (source_chars.count(t[0]) + 33)
            for t in pairwise(token)
        ]
        return math.log(math.prod(probs))

    tokens_df = table(spark, [("a9",), ("aqua-Zq9",), ("+/xyz",)], "t string")
    for token, score in tokens_df.select(
        "t", trained_model.score(F.col("t"))
    ).collect():
        log_ratio = log_likelihood(token, samples[True]) - log_likelihood(
            token, samples[False]
        )
        assert score == pytest.approx(log_ratio)


def test_redaction_replaces_each_merged_span_once(spark, model):
    expected_by_text = {
        f'é token = "{HEX_DIGEST}" and {RANDOM_KEY}': 'é token = "[SECRET]" and [SECRET]',
        "getCustomerAccountBalance stays": "getCustomerAccountBalance stays",
        HEX_DIGEST: "[SECRET]",
        f"use {RANDOM_KEY[:16]}, not xQ7": "use [SECRET], not xQ7",
        **{
            line: line
            for line in ("-" * 40, "_" * 30, "A" * 30, "+---" * 9, "+-" * 20, "/" * 30)
        },
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(
        create_documents_df(spark, enumerate(expected_by_text)), model
    ).orderBy("doc_id")
    assert [row["text"] for row in to_dicts(redacted_df)] == list(
        expected_by_text.values()
    )


def test_only_rules_apply_without_valid_training_samples(spark):
    samples = [(None, True), ("ab", None), ("é", False)]
    untrained_model = train_secret_model(
        table(spark, samples, "sample string, is_secret boolean")
    )
    (row,) = to_dicts(
        find_secrets(
            create_documents_df(spark, [(1, f"{RANDOM_KEY} {HEX_DIGEST}")]),
            untrained_model,
        )
    )
    assert [secret["kind"] for secret in row["secrets"]] == ["hex"]
    assert find_secrets(create_documents_df(spark, []), untrained_model).isEmpty()


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    rows = [(1, f'😀é token = "{HEX_DIGEST}" password=short')]
    docs_df = table(spark, rows, "doc_id bigint, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = to_dicts(queries.secret_findings(spark, str(tmp_path)))
    assert row["base_sha256"] == hashlib.sha256(b"assign:3:52,hex:12:52").hexdigest()
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 0, 1)


def test_full_corpus_findings_match_reference(spark, data_dir):
    actual = {
        row["doc_id"]: row for row in to_dicts(queries.secret_findings(spark, data_dir))
    }
    for doc in read_table(data_dir, "documents"):
        spans = [
            ":".join(map(str, s))
            for s in find_expected_secrets(doc["text"], whole_matches=True)
        ]
        row = actual[doc["doc_id"]]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(spans) <= set(row["spans"].split(","))
        assert row["n_random"] == len(re.findall("[0-9a-fA-F]{40}", doc["text"]))
