"""Language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored using character n-grams.
Viterbi decoding with a language-switch penalty then segments the text into labeled spans.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import in_sample
from ledgerline.llm.staging import arrow_schema, limit_arrow_batch_size, map_batches
from ledgerline.llm.viterbi import decode_best_spans
from ledgerline.llm.words import (
    make_byte_predicate,
    iter_text_slices,
    split_words,
    hash_windows,
)

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"

# Unicode ranges per script. A mixed-script word is assigned to whichever is listed last.
SCRIPTS = {
    "other": (),
    "Latin": ((0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x139F),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
}
# Minimum fraction of a language's letters in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

NGRAM_ORDERS = (1, 2, 3, 4)
# Number of hashed n-gram features. Index NUM_FEATURES is the sentinel for "no n-gram".
NUM_FEATURES = 2**17
# A text's n-gram likelihood is normalized so that 0 matches random n-grams and 1 matches its
# language's training data. Across this range, the score multiplier ramps from almost 0 to 1.
FAMILIARITY = (0.6, 0.8)
# Word scores are quantized to 1/16 nat, and the evidence from a single word is capped.
STEPS_PER_NAT = 16
MAX_WORD_NATS = 6
# Size of one decoding chunk, measured as bytes of text times number of languages.
DECODED_CELLS = 2**23

_is_word_byte = make_byte_predicate(
    [*string.ascii_letters.encode(), *range(0x80, 0x100)]
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log probabilities per feature and language, plus the candidate languages for each script.

    `languages` is sorted by descending frequency. The two rows of `usual` hold each language's
    mean log probability for random n-grams and for its own n-grams. `switch_penalty` is in nats.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray
    admitted: np.ndarray
    usual: np.ndarray
    switch_penalty: float = 10.0

    def __post_init__(self) -> None:
        if not 0 <= self.switch_penalty <= 500:
            raise ValueError("switch_penalty must lie between 0 and 500")


def train_language_model(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    smoothing: float = 0.1,
    most_languages: int = 256,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than `documents_per_language` texts are downsampled to roughly that many by
    text hash. Every task holds a copy of the model and each language adds 0.5 MiB to it, so more
    than `most_languages` distinct labels raises `ValueError`.
    """
    labeled_docs = docs.select("lang", "text").dropna()
    doc_counts = docs.select("lang").dropna().groupBy("lang").count()
    doc_counts = doc_counts.orderBy(F.desc("count"), "lang").take(most_languages + 1)
    if len(doc_counts) > most_languages:
        raise ValueError(
            f"lang has more than {most_languages} values; raise most_languages"
        )
    languages = [language for language, _ in doc_counts]
    counts = np.zeros((NUM_FEATURES + len(SCRIPTS), len(languages)), np.float32)
    if languages:
        label = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
        fraction = F.get(
            F.lit([documents_per_language / count for _, count in doc_counts]), label
        )
        sample = labeled_docs.filter(in_sample(["text"], fraction)).select(
            label.alias("label"), "text"
        )
        stats = map_batches(
            sample, _count_features, "label int, feature int, seen double"
        )
        stats = (
            stats.groupBy("feature", "label").agg(F.sum("seen").alias("seen")).toArrow()
        )
        counts[stats["feature"].to_numpy(), stats["label"].to_numpy()] = stats[
            "seen"
        ].to_numpy()

    trained_labels = np.flatnonzero(counts.any(axis=0))
    smoothed = counts[:NUM_FEATURES, trained_labels] + smoothing
    letter_counts = counts[NUM_FEATURES:, trained_labels]
    log_probs = np.log(smoothed / smoothed.sum(axis=0, dtype=float))
    # Use leave-one-out estimates to approximate how each n-gram would score in unseen text.
    held_out_log_probs = np.log(
        np.maximum(smoothed - 1, smoothing) / smoothed.sum(axis=0, dtype=float)
    )
    ngram_counts = counts[:NUM_FEATURES, trained_labels]
    return LanguageModel(
        tuple(languages[label] for label in trained_labels),
        np.ascontiguousarray(np.pad(log_probs, ((0, 1), (0, 0))), np.float32),
        letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(axis=0),
        np.array(
            [
                log_probs.mean(axis=0),
                (held_out_log_probs * ngram_counts).sum(axis=0)
                / ngram_counts.sum(axis=0),
            ]
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to `docs`, using only each row's full text.

    The prediction is the language whose spans cover the most letters, with ties going to the more
    frequent language. The score is the fraction of letters covered times the model's confidence in
    those spans. It is near 0 when their `FAMILIARITY` is low, as with junk or an unseen language.
    Span offsets are in code points, and spans in a script that no language uses are ``und``. Null
    text, text without letters, and any text scored by an empty model get ``und`` with score 0.
    Duplicate rows are scored independently, and empty input returns no rows.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "lang_spans")}
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Keep rows identified as one of the model's languages with a score of at least `min_score`.

    An empty model only filters out texts that contain no letters.
    """
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    score = _predict_language(docs, model)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    result_type = pa.struct(arrow_schema(PREDICTION_SCHEMA))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(texts, DECODED_CELLS // (len(model.languages) + 1))
        return pa.array(
            [
                prediction
                for chunk in chunks
                for prediction in _identify_batch(chunk, model)
            ],
            result_type,
        )

    return identify(docs["text"])


class _WordFeatures:
    """Letter count, script and n-gram features for each word in a vocabulary."""

    def __init__(self, vocabulary: Sequence[str]) -> None:
        joined_words = " ".join(["", *vocabulary, ""]).lower()
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
        is_letter = np.char.isalpha(code_points.view("<U1"))
        self.firsts = np.flatnonzero(code_points == ord(" "))[:-1]
        self.word = np.cumsum(code_points == ord(" "))[:-1] - 1
        self.letters = np.add.reduceat(is_letter.astype(np.int32), self.firsts)
        self.scripts = np.maximum.reduceat(
            _lookup_scripts(code_points) * is_letter, self.firsts
        )

        letter_codes = np.where(is_letter, code_points, 0).astype(np.uint64)
        self.features = np.full((len(NGRAM_ORDERS), len(self.word)), NUM_FEATURES)
        for row, order in zip(self.features, NGRAM_ORDERS):
            hashes = hash_windows(letter_codes, order)[: len(row)]
            end_offset = max(order - 2, 0)
            in_word = (
                self.word[: len(hashes)]
                == self.word[end_offset : end_offset + len(hashes)]
            )
            features = (hashes + np.uint64(order)) % np.uint64(NUM_FEATURES)
            np.copyto(row[: len(hashes)], features, "unsafe", in_word & (hashes != 0))


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    script_ids = np.zeros(code_points.max() + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPTS.values()):
        for low, high in ranges:
            script_ids[low : high + 1] = script_id
    return script_ids[code_points]


def _count_features(batch: pa.RecordBatch) -> Iterator[dict]:
    labels = batch["label"].to_numpy()
    for label in np.unique(labels):
        words = split_words(batch["text"].filter(labels == label), _is_word_byte)
        word_features = _WordFeatures(words.vocabulary)
        word_counts = np.bincount(words.codes)
        weights = np.tile(word_counts[word_features.word], len(NGRAM_ORDERS))
        ngram_counts = np.bincount(
            word_features.features.ravel(), weights, NUM_FEATURES
        )[:NUM_FEATURES]
        letter_counts = np.bincount(
            word_features.scripts, word_counts * word_features.letters, len(SCRIPTS)
        )
        counts = np.concatenate([ngram_counts, letter_counts])
        features = np.flatnonzero(counts)
        yield {
            "label": np.full(len(features), label),
            "feature": features,
            "seen": counts[features],
        }


def _score_words(
    word_features: _WordFeatures,
    log_probs: np.ndarray,
    model: LanguageModel,
    penalty: int,
) -> np.ndarray:
    """Score each word per language (``und`` last), relative to the best label its script allows.

    Disallowed labels score so low that switching to another label and back is always cheaper.
    """
    nats = np.pad(log_probs / len(NGRAM_ORDERS), ((0, 0), (0, 1)))
    is_allowed = np.column_stack([model.admitted, ~model.admitted.any(axis=1)])[
        word_features.scripts
    ]
    nats -= nats.max(axis=1, keepdims=True, where=is_allowed, initial=-np.inf)
    quantized_scores = np.rint(np.maximum(nats, -MAX_WORD_NATS) * STEPS_PER_NAT)
    disallowed_score = -(2 * penalty + MAX_WORD_NATS * STEPS_PER_NAT + 1)
    return np.where(is_allowed, quantized_scores, disallowed_score).astype(np.int16)


def _identify_batch(texts: pa.Array, model: LanguageModel) -> list[tuple]:
    words = split_words(texts, _is_word_byte)
    word_features = _WordFeatures(words.vocabulary)
    alpha_indices = np.flatnonzero(word_features.letters[words.codes])
    if not model.languages or not len(alpha_indices):
        return [(UNDETERMINED, 0.0, [])] * len(texts)

    penalty = round(model.switch_penalty * STEPS_PER_NAT)
    codes = words.codes[alpha_indices]
    position_log_probs = sum(
        model.log_chances.take(row, axis=0) for row in word_features.features
    )
    log_probs = np.add.reduceat(position_log_probs, word_features.firsts)
    scores = _score_words(word_features, log_probs, model, penalty).take(codes, axis=0)
    is_text_start = np.zeros(len(codes) + 1, bool)
    is_text_start[np.searchsorted(alpha_indices, words.bounds)] = True
    span_starts, span_ends, labels = decode_best_spans(
        scores, is_text_start[:-1], penalty
    ).T
    text_ids = words.text_of(alpha_indices[span_starts])

    letter_counts = np.zeros((len(texts), scores.shape[1]))
    np.add.at(
        letter_counts,
        (text_ids, labels),
        np.add.reduceat(word_features.letters[codes], span_starts),
    )
    pred_labels = letter_counts[:, :-1].argmax(axis=1)
    is_pred_span = labels == pred_labels[text_ids]
    evidence = np.zeros(letter_counts.shape)
    np.add.at(
        evidence,
        text_ids[is_pred_span],
        np.add.reduceat(scores, span_starts, dtype=np.int64)[is_pred_span],
    )
    odds = np.exp((evidence - evidence.max(axis=1, keepdims=True)) / STEPS_PER_NAT)
    coverage = letter_counts / np.maximum(letter_counts.sum(axis=1, keepdims=True), 1)
    confidence = (coverage * odds)[np.arange(len(texts)), pred_labels] / odds.sum(
        axis=1
    )

    is_pred_word = np.repeat(is_pred_span, span_ends - span_starts)
    pred_text_ids = np.repeat(text_ids, span_ends - span_starts)[is_pred_word]
    pred_codes = codes[is_pred_word]
    ngram_counts = np.add.reduceat(
        (word_features.features < NUM_FEATURES).sum(axis=0), word_features.firsts
    )
    total_log_probs = np.bincount(
        pred_text_ids, log_probs[pred_codes, pred_labels[pred_text_ids]], len(texts)
    )
    mean_log_probs = total_log_probs / np.maximum(
        np.bincount(pred_text_ids, ngram_counts[pred_codes], len(texts)), 1
    )
    random_baseline, train_baseline = model.usual[:, pred_labels]
    familiarity = (mean_log_probs - random_baseline) / np.maximum(
        train_baseline - random_baseline, 1e-9
    )
    confidence *= np.interp(familiarity, FAMILIARITY, (0.01, 1))

    label_names = (*model.languages, UNDETERMINED)
    char_starts = words.characters_before(
        words.starts[alpha_indices[span_starts]], text_ids
    )
    char_ends = words.characters_before(
        words.ends[alpha_indices[span_ends - 1]], text_ids
    )
    spans = [[] for _ in range(len(texts))]
    for text_id, start, end, label in np.column_stack(
        [text_ids, char_starts, char_ends, labels]
    ).tolist():
        spans[text_id].append((start, end, label_names[label]))
    return [
        (label_names[pred_label] if text_spans else UNDETERMINED, score, text_spans)
        for pred_label, score, text_spans in zip(pred_labels, confidence, spans)
    ]
