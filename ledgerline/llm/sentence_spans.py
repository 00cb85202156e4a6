"""Deduplicate spans of consecutive sentences across a corpus."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import KEY, KEY_SCHEMA, keyed_texts
from ledgerline.llm.removal import merge_ranges_by_document, remove_byte_runs
from ledgerline.llm.staging import (
    balanced_join,
    map_batches,
    find_duplicate_rows,
    materialized_stage,
)
from ledgerline.sources.scratch import store

# Sentence boundary: terminal punctuation before whitespace, a full-width terminator, or a newline.
SENTENCE_END = re.compile(
    r"""(\.["')\]]*\s+|!["')\]]*\s+|\?["')\]]*\s+|\n\s*|。\s*|！\s*|？\s*)""".encode()
)
HASH_COLUMNS = ("hash_high", "hash_low")


def remove_repeated_sentences(
    docs: DataFrame, sentences: int = 4, passage_words: int | None = None
) -> DataFrame:
    """Remove duplicate spans, adding ``kept_text`` and ``removed_spans`` (UTF-8 byte offsets).

    A span is any window of `sentences` consecutive sentences, regardless of their length. Matching
    ignores whitespace differences and ASCII case. The first occurrence, ordered by ``doc_id``
    (nulls last) and then position, is kept; every sentence in a later occurrence is removed along
    with its trailing whitespace. Rows with the same id and text count as one document and get the
    same result; different texts sharing an id are ordered by hash. Null text is treated as empty,
    and long texts are not truncated. Other columns are preserved, and empty input returns no rows.

    A long passage may contain too few complete sentences to fill a window. If `passage_words` is
    set, that many words starting or ending at a sentence boundary also form a span, provided they
    fit within `sentences` sentences.
    """
    return remove_byte_runs(
        docs,
        _find_duplicate_spans(docs, sentences, passage_words),
        "kept_text",
        "string",
    )


@materialized_stage
def _find_duplicate_spans(
    docs: DataFrame, sentences: int, passage_words: int | None
) -> DataFrame:
    schema = f"{KEY_SCHEMA}, start int, end int, hash_high bigint, hash_low bigint"
    hash_spans = partial(_hash_spans, sentences=sentences, passage_words=passage_words)
    hashed_spans = store(map_batches(keyed_texts(docs), hash_spans, schema))
    duplicates = store(
        find_duplicate_rows(hashed_spans, "hash_high").drop("occurrences")
    )
    position = F.struct(*KEY, "start")
    first_occurrences = store(
        duplicates.groupBy(*HASH_COLUMNS).agg(F.min(position).alias("first"))
    )
    return merge_ranges_by_document(
        balanced_join(duplicates, first_occurrences, HASH_COLUMNS).filter(
            position != F.col("first")
        )
    )


def _iter_hashed_spans(
    text: bytes, window_size: int, length: int | None
) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, end, 128-bit hash) for spans of `window_size` sentences or `length` words."""
    parts = [*SENTENCE_END.split(text.lower()), b""]
    sentences = list(map(bytes.__add__, parts[::2], parts[1::2]))
    byte_offsets = [0, *accumulate(map(len, sentences))]
    sentence_words = [sentence.split() for sentence in sentences]
    normalized = list(map(b" ".join, sentence_words))
    for start in range(len(normalized) - window_size + 1):
        window = normalized[start : start + window_size]
        # Leading or trailing whitespace does not count as a sentence.
        if window[0] and window[-1]:
            yield byte_offsets[start], byte_offsets[
                start + window_size
            ], xxhash.xxh3_128_digest(b" ".join(window))
    if length is None:
        return

    words = list(chain.from_iterable(sentence_words))
    word_offsets = [0, *accumulate(map(len, sentence_words))]

    def get_byte_offset(word_idx: int) -> int:
        sentence_idx = bisect_right(word_offsets, word_idx) - 1
        if word_idx == word_offsets[sentence_idx]:
            return byte_offsets[sentence_idx]
        return byte_offsets[sentence_idx + 1] - len(
            sentences[sentence_idx].split(None, word_idx - word_offsets[sentence_idx])[
                -1
            ]
        )

    for start in _passage_starts(word_offsets, window_size, length):
        digest = xxhash.xxh3_128_digest(b" ".join(words[start : start + length]))
        yield get_byte_offset(start), get_byte_offset(start + length), digest


def _passage_starts(word_offsets: list[int], window_size: int, length: int) -> set[int]:
    """Return the start indices of the first and last `length` words of each sentence window.

    Includes partial windows at either end of the text.
    """
    windows = zip(
        [0] * window_size + word_offsets, word_offsets + word_offsets[-1:] * window_size
    )
    return {
        word_idx
        for start, end in windows
        if end - start >= length
        for word_idx in (start, end - length)
    }


def _hash_spans(
    batch: pa.RecordBatch, sentences: int, passage_words: int | None
) -> Iterator[dict]:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    spans_by_doc = [
        list(_iter_hashed_spans(text, sentences, passage_words)) for text in texts
    ]
    if any(spans_by_doc):
        row_indices = np.repeat(
            np.arange(len(batch)), [len(spans) for spans in spans_by_doc]
        )
        starts, ends, digests = zip(*(span for spans in spans_by_doc for span in spans))
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        yield {
            **{name: batch[name].take(row_indices) for name in KEY},
            "start": starts,
            "end": ends,
            **dict(zip(HASH_COLUMNS, hashes.T)),
        }
