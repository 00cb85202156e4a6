"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import text_of
from ledgerline.llm.staging import limit_arrow_batch_size

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that the rank files were built with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Places that no match of the split pattern spans or looks across: where white space begins, and
# where punctuation follows a letter or digit.
SAFE_BOUNDARY = r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z0-9一-龥])(?=\p{P})"
PACKED_ID = np.dtype("<u4")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The rank of each token. Texts are encoded in chunks of about `chunk_chars` characters."""

    ranks: Mapping[bytes, int]
    chunk_chars: int = 32_768

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a rank file, by default `DEFAULT_RANK_FILE` in ``TOKENIZER_DIR``.

        The ranks travel with the tasks, so executors do not need the file.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`docs` plus the ``token_ids`` of each whole text; a null or empty text has none.

    The strings of special tokens are ordinary text. Chunking a long text never changes its ids,
    and each row is encoded alone, repeated or not. An empty table gives no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(vocabulary)
        for texts in batches:
            yield pa.array(
                [codec.encode(text) for text in texts.to_pylist()], pa.list_(pa.int32())
            )

    # Left deterministic, the call would be copied into every expression that reads the ids.
    return docs.withColumn("token_ids", token_ids.asNondeterministic()(text_of(docs)))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`rows` plus the raw bytes of their ``token_ids``, as ``decoded``.

    The bytes need not be valid UTF-8, so any slice of ids can be decoded. The result is null if
    the list is null or holds an id that is null or unknown.
    """
    limit_arrow_batch_size(rows.sparkSession)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(vocabulary)
        for lists in batches:
            ids = lists.values.fill_null(-1).to_numpy()
            ranges = zip(
                pairwise(lists.offsets.to_pylist()), lists.is_valid().to_pylist()
            )
            raw = [
                codec.decode(ids[at:end]) if given else None
                for (at, end), given in ranges
            ]
            yield pa.array(raw, pa.binary())

    return rows.withColumn("decoded", decoded(rows["token_ids"]))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """`docs` plus the ``packed_ids`` of each text, and the bytes that these are ``decoded`` to.

    The ids are those of `encode`, as little-endian unsigned 32-bit integers, ready for a token
    file. A task needs one Python worker for this, where `encode` and then `decode` need two.
    """
    limit_arrow_batch_size(docs.sparkSession)
    outputs = ["packed_ids", "decoded"]

    @F.arrow_udf("packed_ids binary, decoded binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(vocabulary)
        for texts in batches:
            packed = [
                codec.encode(text).astype(PACKED_ID).tobytes()
                for text in texts.to_pylist()
            ]
            raw = [codec.decode(np.frombuffer(ids, PACKED_ID)) for ids in packed]
            columns = [pa.array(values, pa.binary()) for values in (packed, raw)]
            yield pa.StructArray.from_arrays(columns, outputs)

    both = token_ids(text_of(docs))
    return docs.withColumns({name: both[name] for name in outputs})


class _Codec:
    """The tokenizer of one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.splitting = self._encoding(SPLIT_PATTERN)

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> np.ndarray:
        size = self.vocabulary.chunk_chars
        start = 0
        parts = []
        while len(text) - start > size:
            boundary = regex.search(SAFE_BOUNDARY, text, pos=start + size)
            end = boundary.start() if boundary else len(text)
            parts.append(self._encode_chunk(text[start:end]))
            start = end
        return np.concatenate([*parts, self._encode_chunk(text[start:])])

    def decode(self, ids: np.ndarray) -> bytes | None:
        try:
            return self.splitting.decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.vocabulary.chunk_chars:
            return self.splitting.encode_to_numpy(chunk, disallowed_special=()).view(
                np.int32
            )
        # Tiktoken's own matcher runs out of stack on very long runs, so these are split here.
        pieces = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        ids = (
            token for piece in pieces for token in self.unsplit.encode_ordinary(piece)
        )
        return np.fromiter(ids, np.int32)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = dict(self.vocabulary.ranks)
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
