"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Each text is tokenized twice: literally, and as a template in which every number, name and unit is
a typed placeholder (slot). Token windows of both forms are hash-joined with those of the benchmark.
Matches on the same diagonal (position offset) form an alignment, which counts only if its slots
are filled consistently: item values and document values must map one-to-one.

A *stem* is boilerplate shared by many different templates, such as an instruction. Stems generate
no candidate pairs and are not evidence on their own: they only extend a match on item-specific
words. Items that differ only in their slot values share a template, which is represented by the
first of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_results,
    keyed_texts,
    with_results,
)
from ledgerline.llm.staging import balanced_join, map_batches, materialized_stage
from ledgerline.llm.words import (
    make_byte_predicate,
    hash_values,
    pack_bytes,
    split_words,
    hash_windows,
)
from ledgerline.sources.scratch import store, store_with_metrics

LITERAL, NUMBER, NAME, UNIT = range(4)
# Words that denote a number or a unit of measure.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion half dozen
""".split()
UNIT_SYMBOLS = "mm cm km ft mg kg lb lbs oz ml mph kph usd eur gbp percent".split()
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule
""".split()
IRREGULAR_UNITS = "inch inches foot feet penny pence yen".split()
KIND_OF_WORD = {
    **dict.fromkeys(NUMBER_WORDS, NUMBER),
    **dict.fromkeys(UNIT_SYMBOLS + IRREGULAR_UNITS + UNIT_NAMES, UNIT),
    **{f"{name}s": UNIT for name in UNIT_NAMES},
}

WINDOW_SCHEMA = (
    "window bigint, as_template boolean, place bigint, first_word bigint, last_word bigint, "
    "words array<bigint>, kinds array<tinyint>"
)
# The Bloom filter uses this many bits per benchmark window, capped at 32 MiB.
BLOOM_BITS_PER_WINDOW = 256
MAX_BLOOM_BITS = 2**28

# In scripts written without spaces, each character counts as a word. Their punctuation is in the
# CJK and full-width blocks, and all their UTF-8 encodings start with one of these lead bytes.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
WIDE_PUNCTUATION = (
    r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
_may_be_unspaced = make_byte_predicate(set(range(0xE0, 0xF1)) - {0xE2})

_is_letter = make_byte_predicate([*string.ascii_letters.encode(), *range(0x80, 0x100)])
_is_digit = make_byte_predicate(string.digits.encode())
_joins_digits = make_byte_predicate(b".,:/")
_joins_words = make_byte_predicate(b" -")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have `window_words` words, and a template window needs at least `least_literals`
    literal (non-slot) words. Any shorter item forms a single window and must match in full.
    Alignments with a slot consistency of at least `least_consistency` must cover `least_words`
    words of an item, or the fraction `least_share` of it.

    A window that occurs in more than `most_sharing` templates is a stem. A match must cover
    `least_own_words` non-stem words, or all of them if the item has fewer. An item that consists
    entirely of stems must match in full.
    """

    window_words: int = 8
    least_literals: int = 3
    least_consistency: float = 0.8
    least_words: int = 13
    least_share: float = 0.8
    most_sharing: int = 8
    least_own_words: int = 3

    def enough(self, n_words: Column) -> Column:
        """Return the minimum number of matched words for an item of `n_words` words."""
        return F.ceil(
            F.least(F.lit(self.least_words), n_words * self.least_share)
        ).cast("int")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``matched_words`` and ``reparameterised`` to `docs`.

    `benchmark` has the columns ``item_id`` and ``text``. Items with identical text are reported
    under their minimum id, and null ids are omitted from the list. ``matched_words`` is the largest
    number of words matched in any one item, and ``reparameterised`` indicates whether a slot value
    was changed.

    Matching ignores case and punctuation and scans the full text. Null and empty texts never match,
    and duplicate rows each get a result. Empty input returns no rows, and an empty benchmark flags
    no rows.
    """
    matches = _find_contamination(docs, benchmark, matching)
    empty_ids = F.array().cast(matches.schema["item_ids"].dataType)
    outputs = {
        "contaminated": matches["matched_words"].isNotNull(),
        "item_ids": F.coalesce(matches["item_ids"], empty_ids),
        "matched_words": F.zeroifnull(matches["matched_words"]),
        "reparameterised": F.coalesce(matches["changed"], F.lit(False)),
    }
    return with_results(docs, matches, outputs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag as contaminated."""
    return join_results(
        docs, _find_contamination(docs, benchmark, matching), "left_anti"
    )


@materialized_stage
def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    id_type = items.schema["item_id"].dataType.simpleString()
    item_windows, metrics = store_with_metrics(
        map_batches(
            items.withColumn("item", F.xxhash64("item_id", "text")),
            partial(_item_windows, matching=matching),
            f"item_id {id_type}, item bigint, template bigint, n_words bigint, {WINDOW_SCHEMA}",
        )
    )
    widths = [
        width for (width,) in item_windows.select(F.size("words")).distinct().collect()
    ]
    bloom_filter = _sieve(item_windows, metrics["count"])
    find_windows = partial(
        _document_windows, matching=matching, widths=widths, sieve=bloom_filter
    )
    candidates = store(
        map_batches(keyed_texts(docs), find_windows, f"{KEY_SCHEMA}, {WINDOW_SCHEMA}")
    )
    candidates = candidates.selectExpr(
        *KEY, "window", "place AS found_at", "words AS found"
    )

    window_stats = store(_with_window_frequencies(item_windows, matching))
    thresholds = store(_compute_item_thresholds(window_stats, matching))
    coverage = store(
        _alignments(_match_windows(candidates, window_stats, thresholds, matching))
        .filter(_slot_consistency(F.col("fillings")) >= matching.least_consistency)
        .withColumn("place", F.explode("places"))
        .groupBy(*KEY, "item")
        .agg(F.collect_set("place").alias("places"), F.max("changed").alias("changed"))
    )
    non_stem_count = F.size(F.array_intersect("places", "own_places"))
    return (
        balanced_join(coverage, thresholds, ["item"])
        .withColumn("matched", F.size("places").cast("bigint"))
        .filter(F.col("matched") >= F.col("needed"))
        .filter(
            non_stem_count
            >= F.least(F.lit(matching.least_own_words), F.size("own_places"))
        )
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("matched").alias("matched_words"),
            F.max("changed").alias("changed"),
        )
    )


def _match_windows(
    doc_windows: DataFrame,
    window_stats: DataFrame,
    thresholds: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Return all matching windows for each document-item pair that shares an anchor window.

    Anchors exclude an item's stems and its most frequent windows, which together cover too few
    words for a match. A window shared by many items of one template anchors only the first item.
    """
    is_excluded_stem = F.col("is_stem") & (F.size("own_places") > 0)
    is_redundant = (F.col("uses") > matching.most_sharing) & ~F.col("is_first")
    is_anchor = (
        F.expr("(uses > most_uses) IS NOT TRUE") & ~is_excluded_stem & ~is_redundant
    )
    flagged = window_stats.join(
        thresholds.select("item", "own_places", "most_uses"), "item"
    )
    flagged, metrics = store_with_metrics(
        flagged.withColumn("anchor", is_anchor).drop("own_places"),
        common=F.count_if(~F.col("anchor")),
    )
    anchor_matches = balanced_join(doc_windows, flagged.filter("anchor"), ["window"])
    if not metrics["common"]:
        return anchor_matches
    candidate_pairs = store(anchor_matches.select(*KEY, "item").distinct())
    non_anchors = balanced_join(candidate_pairs, flagged.filter("NOT anchor"), ["item"])
    return anchor_matches.unionByName(
        balanced_join(doc_windows, non_anchors, [*KEY, "window"])
    )


def _with_window_frequencies(
    item_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Add each window's item count (``uses``) and the ``is_stem`` and ``is_first`` flags.

    ``is_first`` marks the first item of each template. Only that item keeps its template windows.
    """
    first_item = F.min_by(
        "item", F.struct(F.isnull("item_id"), "item_id", "item")
    ).alias("first_item")
    representatives = store(item_windows.groupBy("template").agg(first_item))
    frequencies = item_windows.groupBy("window").agg(
        F.count_distinct("item").alias("uses"),
        (F.count_distinct("template") > matching.most_sharing).alias("is_stem"),
    )
    window_stats = balanced_join(item_windows, store(frequencies), ["window"])
    return (
        balanced_join(window_stats, representatives, ["template"], like=item_windows)
        .withColumn("is_first", F.col("item") == F.col("first_item"))
        .filter("is_first OR NOT as_template")
    )


def _compute_item_thresholds(
    window_stats: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Compute the match thresholds for each item.

    ``own_places`` holds the non-stem word positions, ``needed`` is the minimum number of matched
    words, and ``most_uses`` is the maximum frequency of an anchor window.
    """
    item_cols = ("item", "item_id", "n_words")
    words = window_stats.withColumn(
        "word", F.explode(F.sequence("first_word", "last_word"))
    )
    min_words = F.when(F.size("own_places") > 0, matching.enough(F.col("n_words")))
    return (
        words.groupBy(*item_cols, "word")
        .agg(F.max("uses").alias("uses"), F.max("is_stem").alias("is_stem"))
        .groupBy(*item_cols)
        .agg(
            F.collect_list(F.when(~F.col("is_stem"), F.col("word"))).alias(
                "own_places"
            ),
            F.sort_array(F.collect_list("uses"), asc=False).alias("from_commonest"),
        )
        .withColumn("needed", F.coalesce(min_words, F.col("n_words").cast("int")))
        .selectExpr(
            *item_cols,
            "own_places",
            "needed",
            "get(from_commonest, needed - 1) AS most_uses",
        )
    )


def _alignments(matches: DataFrame) -> DataFrame:
    """Aggregate matched item positions and slot values by document, item and diagonal."""
    words = matches.select(
        *KEY,
        "item",
        "as_template",
        (F.col("found_at") - F.col("place")).alias("diagonal"),
        F.sequence("first_word", "last_word").alias("places"),
        F.explode(F.arrays_zip("kinds", "words", "found")).alias("word"),
    )
    word = F.col("word")
    return words.groupBy(*KEY, "item", "as_template", "diagonal").agg(
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
        F.collect_set(F.when(word["kinds"] != LITERAL, word)).alias("fillings"),
        F.max(word["words"] != word["found"]).alias("changed"),
    )


def _slot_consistency(slot_pairs: Column) -> Column:
    """Return 1 if item and document slot values map one-to-one, and a lower score otherwise."""
    distinct_counts = [
        F.size(F.array_distinct(slot_pairs[side])) for side in ("words", "found")
    ]
    return F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size(slot_pairs)), F.lit(1.0)
    )


def _sieve(windows: DataFrame, count: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark windows, used only to prune rows before the join."""
    num_bits = min(MAX_BLOOM_BITS, BLOOM_BITS_PER_WINDOW << count.bit_length())
    probes = F.array(F.col("window"), F.shiftright("window", 32))
    cells = (
        windows.select(F.explode(probes).alias("probe"))
        .groupBy(F.shiftright(F.col("probe").bitwiseAND(num_bits - 1), 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(probe & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom_filter


def _bloom_contains(sieve: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return (sieve[(probes >> 6) & (len(sieve) - 1)] >> (probes & 63)) & 1 == 1


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of letters, digits and the separators inside numbers such as ``1,200.50``.

    The UTF-8 lead bytes C2 and E2 start non-ASCII punctuation and symbols, which are excluded.
    """
    is_digit = _is_digit(data)
    two_byte_symbol = data == 0xC2
    three_byte_symbol = data == 0xE2
    in_word = (_is_letter(data) | is_digit) & ~two_byte_symbol & ~three_byte_symbol
    in_word[1:] &= ~(two_byte_symbol | three_byte_symbol)[:-1]
    in_word[2:] &= ~three_byte_symbol[:-2]
    in_word[1:-1] |= is_digit[:-2] & _joins_digits(data)[1:-1] & is_digit[2:]
    return in_word


def _classify_word(word: str, folded: str) -> int:
    """Classify a word as a number, unit, name or literal.

    Capitalisation implies a name even at the start of a sentence, since names occur there too.
    """
    if word[0].isdigit():
        return NUMBER
    return KIND_OF_WORD.get(folded) or (NAME if word[0].isupper() else LITERAL)


def _segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    if not _may_be_unspaced(pack_bytes(texts)[0]).any():
        return texts
    texts = pc.replace_substring_regex(texts, WIDE_PUNCTUATION, " ")
    return pc.replace_substring_regex(texts, UNSPACED_SCRIPT_PATTERN, r" \0 ")


@dataclass(frozen=True)
class _TokenizedBatch:
    """A batch of tokenized texts. The tokens of text i are at ``bounds[i]:bounds[i + 1]``.

    Token j has a kind and a hashed value, and spans the words ``origins[j]:origins[j + 1]``.
    """

    as_template: bool
    kinds: np.ndarray
    values: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def shown(self) -> np.ndarray:
        """Return the token values to hash into windows. Literal and template values are disjoint."""
        if not self.as_template:
            return self.values
        return np.where(
            self.kinds == LITERAL, ~self.values, self.kinds.astype(np.uint64)
        )

    def rows(
        self,
        metadata: dict,
        hashes: np.ndarray,
        starts: np.ndarray,
        width: int,
        matching: MatchConfig,
    ) -> dict:
        """Build the output columns for the windows at `starts`.

        Skips windows that cross a text boundary and template windows with too few literals.
        """
        text_ids = np.searchsorted(self.bounds, starts, "right") - 1
        indices = starts[:, None] + np.arange(width)
        is_valid = starts + width <= self.bounds[text_ids + 1]
        if self.as_template:
            is_valid &= (self.kinds[indices] == LITERAL).sum(
                axis=1
            ) >= matching.least_literals
        starts, text_ids, indices = (
            starts[is_valid],
            text_ids[is_valid],
            indices[is_valid],
        )
        offsets = np.arange(len(starts) + 1) * width
        text_starts = self.origins[self.bounds[text_ids]]
        return {
            **{name: values.take(text_ids) for name, values in metadata.items()},
            "window": hashes[starts],
            "as_template": np.full(len(starts), self.as_template),
            "place": starts - self.bounds[text_ids],
            "first_word": self.origins[starts] - text_starts,
            "last_word": self.origins[starts + width] - text_starts - 1,
            "words": pa.ListArray.from_arrays(
                offsets, self.values[indices.ravel()].view(np.int64)
            ),
            "kinds": pa.ListArray.from_arrays(offsets, self.kinds[indices.ravel()]),
        }


def _tokenize_texts(texts: pa.Array) -> tuple[_TokenizedBatch, _TokenizedBatch]:
    """Tokenize texts literally and as templates, where "Mary Ann" or "two hundred" is one slot."""
    words = split_words(_segment_unspaced_scripts(texts), _is_word_byte)
    folded = [word.casefold() for word in words.vocabulary]
    kinds = np.fromiter(map(_classify_word, words.vocabulary, folded), np.int8)[
        words.codes
    ]
    values = hash_values(map(str.encode, folded))[words.codes]

    continues_slot = np.zeros(len(kinds) + 1, bool)
    candidates = 1 + np.flatnonzero(
        (kinds[1:] == kinds[:-1]) & np.isin(kinds[1:], (NAME, NUMBER))
    )
    gaps = words.starts[candidates] - 1
    continues_slot[candidates] = (words.ends[candidates - 1] == gaps) & _joins_words(
        words.data[gaps]
    )
    continues_slot[words.bounds] = False
    word_offsets = np.flatnonzero(~continues_slot)
    tokens = kinds[word_offsets[:-1]], np.add.reduceat(values, word_offsets[:-1])
    return (
        _TokenizedBatch(
            False, kinds, values, np.arange(len(continues_slot)), words.bounds
        ),
        _TokenizedBatch(
            True, *tokens, word_offsets, np.searchsorted(word_offsets, words.bounds)
        ),
    )


def _item_windows(batch: pa.RecordBatch, matching: MatchConfig) -> Iterator[dict]:
    literal, template = tokenizations = _tokenize_texts(batch["text"])
    tokens = template.shown()
    metadata = {
        **{name: batch[name] for name in ("item_id", "item")},
        "template": hash_values(tokens[a:b] for a, b in pairwise(template.bounds)).view(
            np.int64
        ),
        "n_words": np.diff(literal.bounds),
    }
    for tokenized in tokenizations:
        lengths = np.diff(tokenized.bounds)
        widths = np.repeat(np.minimum(lengths, matching.window_words), lengths)
        for width in np.unique(widths):
            hashes = hash_windows(tokenized.shown(), width).view(np.int64)
            starts = np.flatnonzero(widths[: len(hashes)] == width)
            yield tokenized.rows(metadata, hashes, starts, width, matching)


def _document_windows(
    batch: pa.RecordBatch,
    matching: MatchConfig,
    widths: Sequence[int],
    sieve: np.ndarray,
) -> Iterator[dict]:
    for tokenized in _tokenize_texts(batch["text"]):
        tokens = tokenized.shown()
        for width in widths:
            hashes = hash_windows(tokens, width).view(np.int64)
            starts = np.flatnonzero(_bloom_contains(sieve, hashes))
            starts = starts[_bloom_contains(sieve, hashes[starts] >> 32)]
            yield tokenized.rows(
                {name: batch[name] for name in KEY}, hashes, starts, width, matching
            )
