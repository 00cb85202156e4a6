"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BytePredicate = Callable[[np.ndarray], np.ndarray]


def make_byte_predicate(byte_values: Iterable[int]) -> BytePredicate:
    """Build a predicate that maps a byte array to a boolean mask of membership in `byte_values`."""
    allowed = set(byte_values)
    lookup_table = bytes(value in allowed for value in range(256))
    return lambda data: np.frombuffer(bytearray(data).translate(lookup_table), bool)


def pack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `target_bytes` each, without splitting any text."""
    _, offsets = pack_bytes(texts)
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1))
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield texts[start:end]


@dataclass(frozen=True)
class TokenizedBatch:
    """The tokens of a batch of texts, in order. Text i has tokens ``bounds[i]:bounds[i + 1]``.

    Token j is ``vocabulary[codes[j]]`` and spans the bytes ``data[starts[j]:ends[j]]``.
    """

    vocabulary: list[str]
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in `data` to code-point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[text_indices]
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - skipped


def split_words(texts: pa.Array, is_word_byte: BytePredicate) -> TokenizedBatch:
    """Tokenize texts into maximal runs of bytes that satisfy `is_word_byte`.

    The predicate must not split a multi-byte character.
    """
    data, offsets = pack_bytes(texts)
    word_mask = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1

    span_offsets = np.append(np.column_stack([starts, ends]), len(data))
    buffers = [None, pa.py_buffer(span_offsets), pa.py_buffer(data)]
    words_and_gaps = pa.Array.from_buffers(
        pa.large_string(), len(span_offsets) - 1, buffers
    )
    encoded = words_and_gaps.take(
        np.arange(0, len(span_offsets) - 1, 2)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedBatch(
        vocabulary, encoded.indices.to_numpy(), bounds, starts, ends, data, offsets
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `window_size` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)
