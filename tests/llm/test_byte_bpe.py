"""Test byte-level BPE against tiktoken run on unchunked text."""

import hashlib
import random
import struct
from dataclasses import replace

import pytest
import tiktoken

from ledgerline.llm import queries
from ledgerline.llm.byte_bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode,
    encode,
    round_trip,
)
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    read_table,
    table,
)
from tests.support import to_dicts, get_physical_plan


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def plain(vocabulary):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.mark.parametrize("chunk_chars", [3, 32_768])
def test_chunking_preserves_token_ids(spark, vocabulary, plain, chunk_chars):
    rng = random.Random(6)
    fragments = [
        " ",
        "  ",
        "\n",
        "\r\n",
        " ",
        "\x1c",
        "'",
        "s",
        "ll",
        "it",
        "12",
        ".",
        "漢",
        "。",
        "😀",
    ]
    texts = [None, "", "<|endoftext|>", "\0", "word " * 50_000, "x" * 70_000]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    docs = create_documents_df(
        spark, [(None, text) for text in texts + texts[:3]], "token_ids", "decoded"
    )
    chunked_vocab = replace(vocabulary, chunk_chars=chunk_chars)
    rows = to_dicts(decode(encode(docs, chunked_vocab), chunked_vocab))
    assert len(rows) == len(texts) + 3
    assert_columns_preserved(rows)
    for row in rows:
        assert row["token_ids"] == plain.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_round_trip_preserves_long_whitespace_run(spark, vocabulary):
    text = "a" + " " * 1_200_000 + "b"
    (row,) = to_dicts(
        decode(encode(create_documents_df(spark, [(1, text)]), vocabulary), vocabulary)
    )
    assert row["decoded"] == text.encode()


def test_packed_ids_round_trip_for_edge_case_texts(spark, vocabulary, plain):
    texts = [None, "", "", "<|endoftext|>", "\0", "漢😀 it's", "word " * 50_000]
    docs = create_documents_df(
        spark, [(None, text) for text in texts], "packed_ids", "decoded"
    )
    rows = to_dicts(round_trip(docs, vocabulary))
    assert [row["text"] for row in rows] == texts
    assert_columns_preserved(rows)
    for row in rows:
        ids = plain.encode_ordinary(row["text"] or "")
        assert row["packed_ids"] == struct.pack(f"<{len(ids)}I", *ids)
        assert row["decoded"] == (row["text"] or "").encode()
    assert round_trip(create_documents_df(spark, []), vocabulary).collect() == []


def test_decode_returns_raw_bytes_or_null(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    id_lists = [[lead_byte_id], [], None, [1, None], [10**6], [-5]]
    result = decode(
        table(spark, [(ids,) for ids in id_lists], "token_ids array<int>"), vocabulary
    )
    assert [row["decoded"] for row in to_dicts(result)] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_full_corpus_is_encoded_once(spark, data_dir, plain):
    result = queries.token_round_trip(spark, data_dir)
    assert get_physical_plan(result, "simple").count("token_ids(") == 1
    actual = {doc_id: rest for doc_id, *rest in result.collect()}
    for doc in read_table(data_dir, "documents"):
        ids = plain.encode_ordinary(doc["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert actual[doc["doc_id"]] == [len(ids), *digests]
