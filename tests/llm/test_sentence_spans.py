"""Test sentence span deduplication against hand-computed cases and a sequential reference."""

import random
import re
from itertools import accumulate

from ledgerline.llm import queries
from ledgerline.llm.sentence_spans import remove_repeated_sentences
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    read_table,
)
from tests.support import to_dicts


def deduplicate_spans_sequentially(texts, num_sentences=4, length=51):
    seen = set()
    for text in texts:
        sentences = re.findall(r"""(?s).*?(?:[.!?]["')\]]*\s+|\n\s*)|.+""", text)
        words_by_sentence = [
            re.findall(r"(?a)\s*\S+\s*", sentence) for sentence in sentences
        ]
        words = [
            word for sentence_words in words_by_sentence for word in sentence_words
        ]
        boundaries = sorted({0, *accumulate(map(len, words_by_sentence))})
        spans = {*zip(boundaries, boundaries[num_sentences:])}
        for window_size in range(1, num_sentences + 1):
            for start, end in zip(boundaries, boundaries[window_size:]):
                if end - start >= length:
                    spans |= {(start, start + length), (end - length, end)}
        removed_indices = set()
        for start, end in sorted(spans):
            normalised = tuple("".join(words[start:end]).encode().lower().split())
            removed_indices.update(range(start, end) if normalised in seen else [])
            seen.add(normalised)
        prefix = text[: len(text) - len("".join(words))]
        yield prefix + "".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )


def test_removes_later_duplicates_of_three_sentence_spans(spark, any_limits):
    cases = [
        (1, "A a. B b! C c? D d.", "A a. B b! C c? D d."),
        (1, "A a. B b! C c? D d.", "A a. B b! C c? D d."),
        (2, "É é. a  A. B b!\nC c? D d. Ü ü.", "É é. Ü ü."),
        (3, "A a. B b! X x. C c? D d.", "A a. B b! X x. C c? D d."),
        (4, "P. Q. R. P. Q. R. S.", "P. Q. R. S."),
        (5, "一。二。三。", "一。二。三。"),
        (6, "零。一。二。三。", "零。"),
        (7, "\n\nA a. B b!", "\n\nA a. B b!"),
        (8, "\n\nA a. B b!", "\n\nA a. B b!"),
        (None, "B b! C c? D d.", ""),
        (9, "", ""),
        (9, None, ""),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases], "kept_text")
    actual = to_dicts(remove_repeated_sentences(docs_df, sentences=3))
    assert_columns_preserved(actual)
    actual = [(row["doc_id"], row["text"], row["kept_text"]) for row in actual]
    assert sorted(actual, key=str) == sorted(cases, key=str)


def test_removes_span_of_short_sentences_and_keeps_single_long_sentence(spark):
    rng = random.Random(9)
    sentence = generate_text(rng, 55) + ". "
    long_text = "".join(generate_text(rng, 7) + ". " for _ in range(8000))
    rows = [
        (1, f"Yes. No. Maybe. So. {long_text}{sentence}"),
        (2, f"Yes. No. Maybe. So. {sentence}End."),
    ]
    result_df = remove_repeated_sentences(create_documents_df(spark, rows)).orderBy(
        "doc_id"
    )
    assert [row["kept_text"] for row in to_dicts(result_df)] == [
        rows[0][1],
        f"{sentence}End.",
    ]


def test_removes_duplicates_over_fifty_words_regardless_of_sentence_count(
    spark, tmp_path
):
    def make_sentence(stem, num_words):
        return " ".join(f"{stem}{i}" for i in range(num_words)) + ". "

    long = make_sentence("é", 30) + make_sentence("b", 21)
    short = make_sentence("c", 30) + make_sentence("d", 20)
    cases = [
        (1, f"One {long}two {short}", f"One {long}two {short}"),
        (2, f"Three {long}four {short}five", f"Three four {short}five"),
        (3, long, ""),
        (4, " " + make_sentence("e", 51), " " + make_sentence("e", 51)),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases]).select(
        "doc_id", "text"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.repeated_sentence_removal(spark, str(tmp_path)).orderBy(
        "doc_id"
    )
    assert [row["text"] for row in to_dicts(result_df)] == [case[2] for case in cases]


def test_full_corpus_matches_sequential_reference(spark, data_dir):
    docs = sorted(read_table(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    texts = [doc["text"] for doc in docs]
    actual = to_dicts(
        queries.repeated_sentence_removal(spark, data_dir).orderBy("doc_id")
    )
    assert [row["text"] for row in actual] == list(
        deduplicate_spans_sequentially(texts)
    )
    assert all(
        row["n_bytes"] - row["n_removed"] == len(row["text"].encode()) for row in actual
    )
