"""An exact similarity join on the Ratcliff/Obershelp ratio, without comparing all pairs.

The ratio is ``2 * matched / (len(a) + len(b))``, where the matched characters form a common
subsequence. The threshold therefore limits how many characters of a text can be unmatched; this
limit is its *slack*. Two lossless filters use it to generate candidate pairs with equi-joins, and
only those candidates are scored.

Short entries
    The first few matched characters lie within the slack of the start of both texts, and the last
    few within the slack of the end. Each text emits one signature per possible choice of these
    characters, and a candidate pair must share a signature. The prefix and suffix lengths are tuned
    on the entries to keep collisions rare, even if many entries share a prefix or suffix. See
    `routes` for how signatures that are too large to broadcast are matched without shuffling them.

Long entries
    These have too many subsequences to enumerate, so they use a q-gram count filter. There are too
    few unmatched characters for every window of q matched characters to span two of them. A pair
    must therefore share several q-grams at nearby positions, each contiguous in one text and
    skipping at most one character in the other.

    A frequent word would still match every entry that contains it. To avoid this, each probe prunes
    the positions of its most frequent q-grams and lowers the required overlap by the same number.
    It uses shorter q-grams if that makes pruning more effective.
"""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.gestalt import matched_characters
from ledgerline.operators.joins import Lookup, salted_join
from ledgerline.operators.routes import find_candidate_pairs
from ledgerline.operators.selection import filter_without_pushdown, union_all
from ledgerline.operators.sizing import estimate_task_count, build_hot_key_predicate
from ledgerline.runtime import BROADCAST_BYTES
from ledgerline.sources.scratch import store, store_with_metrics

# Entries with more slack than this are treated as long.
MAX_SLACK = 7
MAX_GRAM_LENGTH = 8
# A q-gram is frequent if it occurs more than this many times across the entries.
COMMON_GRAM = 32
# A signature with this many probes is a hot key and is salted across all partitions.
CROWDED_PROBES = 4_000
# Memory overhead of an index row, excluding its text.
INDEX_ROW_BYTES = 64
# Sample size for tuning the signature layout. Smaller indexes use the default layout.
LAYOUT_SAMPLE = 3_000
DEFAULT_LAYOUT = (3, 0)
MAX_CHARS_PER_END = 7
TYPICAL_SLACK = 3
# Approximate cost of generating a signature row, relative to one comparison.
ROW_COST = 10

# Bitmask over 32 character buckets: one bit for the first occurrence and one for any repeat.
LETTER_BITMASK_SQL = """
    aggregate(
        transform(split({text}, ''), letter -> shiftleft(1L, ascii(letter) % 32)),
        0L,
        (seen, bit) -> seen | bit | shiftleft(seen & bit, 32))
"""


class FuzzyIndex:
    """A similarity search index over distinct, non-empty texts."""

    def __init__(self, entries: DataFrame, column: str) -> None:
        self._spark = entries.sparkSession
        self._column = column
        length = F.length(column)
        self.entries, metrics = store_with_metrics(
            entries, longest=F.max(length), characters=F.sum(length)
        )
        self._count = metrics["count"]
        self._longest = metrics["longest"]
        self._characters = metrics["characters"]
        self._layout = DEFAULT_LAYOUT
        if self._count > LAYOUT_SAMPLE:
            sample = (
                self.entries.select(column)
                .orderBy(F.xxhash64(column))
                .take(LAYOUT_SAMPLE)
            )
            self._layout = choose_signature_layout(
                [text for (text,) in sample], self._count
            )

    def matches(self, probes: DataFrame, threshold: float) -> DataFrame:
        """Return every ``(probe, entry, score)`` with a score of at least `threshold`.

        `probes` must use the same text column name as the entries, and is deduplicated. The score
        is not symmetric: ties between equally long blocks are broken by position in the probe.
        """
        if not 2 / 3 < threshold <= 1:
            raise ValueError("the filters need a threshold above 2/3 and at most 1")
        bounds = _LengthBounds(threshold)
        unique_probes = _repartition_texts(
            _select_non_empty_texts(probes, self._column, "probe"), "probe"
        ).distinct()
        pairs = self._short_candidates(unique_probes, bounds)
        if self._longest > bounds.longest_short_text:
            pairs = pairs.unionByName(self._long_candidates(unique_probes, bounds))
        candidates = _filter_by_edit_distance(pairs, bounds)
        matched_count = matched_characters(
            F.col("probe"), F.col("entry"), F.expr(bounds.needed)
        )
        return (
            candidates.withColumn("matched", matched_count)
            .filter("matched IS NOT NULL")
            .selectExpr(
                "probe", "entry", "2D * matched / (probe_size + entry_size) AS score"
            )
        )

    def _entries(self, condition: str) -> DataFrame:
        entries = _select_non_empty_texts(self.entries, self._column, "entry").filter(
            condition
        )
        return (
            _repartition_texts(entries, "entry")
            if self._count > LAYOUT_SAMPLE
            else entries
        )

    def _short_candidates(self, probes: DataFrame, bounds: _LengthBounds) -> DataFrame:
        max_length = min(self._longest, bounds.longest_short_text)
        entries = self._entries(f"entry_size <= {max_length}")
        probes = probes.filter(f"probe_size <= {bounds.longest_partner(max_length)}")
        max_index_rows = self._count * _count_signatures(
            self._layout, bounds.slack(max_length)
        )
        if max_index_rows * (INDEX_ROW_BYTES + max_length) > BROADCAST_BYTES.of(
            self._spark
        ):
            pairs = find_candidate_pairs(
                probes, entries, self._count, self._layout, bounds.ratio
            )
            # False positives grow with the product of both inputs, so filter before the shuffle.
            return (
                _filter_by_edit_distance(pairs, bounds)
                .select("probe", "entry")
                .distinct()
            )
        entry_signatures = F.broadcast(
            _generate_signatures(entries, "entry", self._layout, bounds)
        )
        joined = _generate_signatures(probes, "probe", self._layout, bounds).join(
            entry_signatures, "signature"
        )
        can_reach_threshold = f"""
            {bounds.needed} <= least(
                probe_size - greatest(probe_skips, bit_count(probe_letters & ~entry_letters)),
                entry_size - greatest(entry_skips, bit_count(entry_letters & ~probe_letters)))
        """
        return joined.filter(can_reach_threshold).select("probe", "entry").distinct()

    def _long_candidates(self, probes: DataFrame, bounds: _LengthBounds) -> DataFrame:
        min_length = bounds.longest_short_text + 1
        gram_length = bounds.gram_length
        entries = self._entries(f"entry_size >= {min_length}")
        probes = probes.filter(f"probe_size >= {min_length - bounds.slack(min_length)}")
        probe_grams, entry_grams, gram_lengths = (
            grams(probes, "probe", gram_length),
            grams(entries, "entry", gram_length),
            [gram_length],
        )
        if (
            self._count > COMMON_GRAM
            and not _find_frequent_grams(entry_grams).isEmpty()
        ):
            gram_lengths = sorted({gram_length, gram_length // 2 + 1})
            entry_grams = union_all(
                grams(entries, "entry", length) for length in gram_lengths
            )
            probe_grams = union_all(
                grams(probes, "probe", length) for length in gram_lengths
            )
            probe_grams = _prune_frequent_grams(
                probe_grams, _find_frequent_grams(entry_grams), bounds
            )
        else:
            probe_grams = probe_grams.withColumn("left_out", F.lit(0))
        shared_grams = self._join(
            probe_grams,
            entry_grams,
            self._characters * sum(gram_lengths) * INDEX_ROW_BYTES,
        )
        probe_slack = f"(probe_size - {bounds.needed})"
        entry_slack = f"(entry_size - {bounds.needed})"
        return (
            shared_grams.filter(f"least({probe_slack}, {entry_slack}) >= 0")
            .filter(
                f"probe_start - entry_start BETWEEN -{entry_slack} AND {probe_slack}"
            )
            .groupBy(
                "probe", "probe_size", "probe_gram", "left_out", "entry", "entry_size"
            )
            .count()
            .filter(f"count >= {bounds.shared_grams} - left_out")
            .selectExpr("probe AS probe_hash", "entry AS entry_hash")
            .join(probes, F.expr("xxhash64(probe) = probe_hash"))
            .join(entries, F.expr("xxhash64(entry) = entry_hash"))
            .select("probe", "entry")
        )

    def _join(
        self, probes: DataFrame, entries: DataFrame, entry_bytes: int
    ) -> DataFrame:
        """Join on ``signature``, broadcasting entries that are known to fit and salting otherwise."""
        if entry_bytes <= BROADCAST_BYTES.of(self._spark):
            return probes.join(F.broadcast(entries), "signature")
        is_hot = build_hot_key_predicate(probes, ["signature"], CROWDED_PROBES)
        # Prevent an automatic broadcast: Spark's size estimates ignore the explode into signatures.
        entries = entries.hint("merge")
        return salted_join(
            probes, entries, ["signature"], hot=is_hot, spread_by=["probe"]
        )


class _LengthBounds:
    """Length bounds derived from a similarity threshold, using exact integer arithmetic."""

    def __init__(self, threshold: float) -> None:
        self.ratio = ratio = Fraction(str(threshold))
        numerator = ratio.numerator
        denominator = 2 * ratio.denominator
        # SQL for the minimum number of matched characters a pair needs to reach the threshold.
        self.needed = f"(({numerator}L * (probe_size + entry_size) + {denominator - 1}) DIV {denominator})"
        # Minimum matched fraction of a text, reached when its shortest possible match is fully matched.
        self._share = ratio / (2 - ratio)
        slack_fraction = max(1 - self._share, Fraction(1, 100))
        self.longest_short_text = math.ceil((MAX_SLACK + 1) / slack_fraction) - 1
        # There are m - q + 1 windows of q matched characters. Each unmatched character falls within
        # q - 1 of them, and it takes two to invalidate a window. Use the largest q that guarantees
        # at least one valid window.
        matched = math.ceil((self.longest_short_text + 1) * self._share)
        unmatched = 2 * matched * (1 - ratio) / ratio
        self.gram_length = min(
            MAX_GRAM_LENGTH, math.ceil(matched / (1 + unmatched / 2))
        )
        # SQL for the minimum number of probe positions at which a matching pair shares a q-gram.
        invalid_windows = (
            f"(probe_gram - 1) * (probe_size + entry_size - 2 * {self.needed}) DIV 2"
        )
        self.shared_grams = f"({self.needed} - (probe_gram - 1) - {invalid_windows})"

    def spare_places_sql(self) -> str:
        """Return SQL for how many probe positions can be pruned without missing any long match."""
        slack = self.slack_sql("probe_size")
        min_length = f"greatest({self.longest_short_text + 1}, probe_size - {slack})"
        max_length = (
            f"int(probe_size * {self._share.denominator}L DIV {self._share.numerator})"
        )
        overlaps = f"transform(sequence({min_length}, {max_length}), entry_size -> {self.shared_grams})"
        return f"int(greatest(array_min({overlaps}) - 1, 0))"

    def longest_partner(self, size: int) -> int:
        return int(size / self._share)

    def slack(self, size: int) -> int:
        return int(size * (1 - self._share))

    def slack_sql(self, size: str) -> str:
        slack_fraction = 1 - self._share
        return f"int({size} * {slack_fraction.numerator}L DIV {slack_fraction.denominator})"


def choose_signature_layout(sample: list[str], count: int) -> tuple[int, int]:
    """Choose the signature prefix and suffix lengths with the lowest estimated cost.

    Longer signatures mean more signatures per text but fewer collisions among the `count` entries.
    The layout only affects performance: every layout finds all matching pairs.
    """

    def estimate_cost(layout: tuple[int, int]) -> float:
        prefix_length, suffix_length = layout
        bucket_sizes = Counter(
            (text[:prefix_length], text[::-1][:suffix_length]) for text in sample
        ).values()
        collision_rate = (
            sum(size * (size - 1) for size in bucket_sizes) / len(sample) ** 2
        )
        # Where collisions are too rare to sample, assume the rate drops tenfold per character.
        expected_collisions = count * max(collision_rate, 0.1 ** sum(layout))
        return _count_signatures(layout, TYPICAL_SLACK) * (
            ROW_COST + expected_collisions
        )

    layouts = product(range(MAX_CHARS_PER_END + 1), repeat=2)
    return min(
        (layout for layout in layouts if sum(layout) >= sum(DEFAULT_LAYOUT)),
        key=estimate_cost,
    )


def _count_signatures(layout: tuple[int, int], slack: int) -> int:
    return math.comb(sum(layout) + slack, slack)


def _select_non_empty_texts(rows: DataFrame, column: str, side: str) -> DataFrame:
    return rows.filter(f"{column} != ''").selectExpr(
        f"{column} AS {side}", f"length({column}) AS {side}_size"
    )


def _filter_by_edit_distance(pairs: DataFrame, bounds: _LengthBounds) -> DataFrame:
    """Add text lengths and keep pairs whose edit distance is within the unmatched-character limit."""
    with_lengths = pairs.selectExpr(
        "*", "length(probe) AS probe_size", "length(entry) AS entry_size"
    )
    max_edits = f"probe_size + entry_size - 2 * {bounds.needed}"
    return filter_without_pushdown(
        with_lengths, F.expr(f"levenshtein(probe, entry) <= {max_edits}")
    )


def _repartition_texts(texts: DataFrame, side: str) -> DataFrame:
    """Set an explicit partition count: the input looks small, but each text explodes into many rows."""
    return texts.repartition(estimate_task_count(texts), side)


def _generate_signatures(
    texts: DataFrame, side: str, layout: tuple[int, int], bounds: _LengthBounds
) -> DataFrame:
    """Generate one signature row per possible choice of a text's first and last matched characters.

    ``skips_n`` counts the characters skipped before the n-th selected one. Out-of-range positions
    yield an empty string, so texts shorter than the signature length still get signatures.
    """
    prefix_length, length = layout[0], sum(layout)
    slack = bounds.slack_sql(f"{side}_size")
    # If the prefix and suffix can overlap, both may skip the same characters, so reset the count.
    initial_suffix_skips = (
        f"IF({side}_size - {slack} < {length}, 0, skips_{prefix_length})"
    )
    df = texts.selectExpr(
        "*", f"{LETTER_BITMASK_SQL.format(text=side)} AS {side}_letters", "0 AS skips_0"
    )
    char_exprs = []
    for n in range(1, length + 1):
        previous_skips = (
            initial_suffix_skips if n == prefix_length + 1 else f"skips_{n - 1}"
        )
        df = df.selectExpr(
            "*", f"explode(sequence({previous_skips}, {slack})) AS skips_{n}"
        )
        position = (
            f"{n} + skips_{n}"
            if n <= prefix_length
            else f"{initial_suffix_skips} - skips_{n} - {n - prefix_length}"
        )
        char_exprs.append(f"substr({side}, {position}, 1)")
    return df.selectExpr(
        side,
        f"{side}_size",
        f"{side}_letters",
        f"skips_{length} AS {side}_skips",
        f"xxhash64({', '.join(char_exprs)}) AS signature",
    )


def grams(texts: DataFrame, side: str, length: int) -> DataFrame:
    """Explode texts into positional q-grams of `length` characters with at most one skip.

    The signature also encodes whether the entry's q-gram has a skip, so a probe's skip-grams match
    only contiguous entry q-grams. The long text is replaced by its hash until few candidates remain.
    """
    start_column = f"{side}_start"
    contiguous = [length]
    skip_positions = range(1, length)
    if side == "entry":
        patterns = [*product(contiguous, [False]), *product(skip_positions, [True])]
    else:
        patterns = [
            *product(contiguous, [False, True]),
            *product(skip_positions, [False]),
        ]
    patterns_sql = ", ".join(
        f"struct({head} AS head, {has_skip} AS entry_skips)"
        for head, has_skip in patterns
    )
    gram_sql = f"substr({side}, {start_column}, head) || substr({side}, {start_column} + head + 1, {length} - head)"
    return (
        texts.selectExpr("*", f"xxhash64({side}) AS hash")
        .selectExpr("*", f"explode(sequence(1, {side}_size)) AS {start_column}")
        .selectExpr("*", f"inline(array({patterns_sql}))")
        .filter(f"{start_column} + {length} - int(head = {length}) <= {side}_size")
        .selectExpr(
            f"hash AS {side}",
            f"{side}_size",
            start_column,
            f"{length} AS {side}_gram",
            f"xxhash64({gram_sql}, entry_skips) AS signature",
        )
    )


def _find_frequent_grams(entry_grams: DataFrame) -> DataFrame:
    return entry_grams.groupBy("signature").count().filter(F.col("count") > COMMON_GRAM)


def _prune_frequent_grams(
    probe_grams: DataFrame, common: DataFrame, bounds: _LengthBounds
) -> DataFrame:
    """Drop each probe's positions with the highest join fan-out, counting them in ``left_out``.

    Each probe keeps only the q-gram length whose remaining positions have the lowest fan-out.
    """
    probe_columns = ["probe", "probe_size", "probe_gram"]
    position_cost = "IF(cost > 0, struct(cost, probe_start), NULL)"
    remaining_cost = (
        "aggregate(slice(places.cost, spare + 1, size(places)), 0L, (a, b) -> a + b)"
    )
    plan_sql = "struct(probe_gram, slice(places.probe_start, 1, spare) AS starts)"
    pruning_plans = (
        Lookup(store(common), ["signature"])
        .onto(probe_grams, spread_by=["probe"])
        .groupBy(*probe_columns, "probe_start")
        .agg(F.sum("count").alias("cost"))
        .groupBy(*probe_columns)
        .agg(F.expr(f"sort_array(collect_list({position_cost}), false) AS places"))
        .withColumn("spare", F.expr(bounds.spare_places_sql()))
        .groupBy("probe")
        .agg(
            F.expr(
                f"min_by({plan_sql}, struct({remaining_cost}, -probe_gram)) AS choice"
            )
        )
        .select("probe", "choice.*")
    )
    return (
        probe_grams.join(store(pruning_plans), ["probe", "probe_gram"])
        .filter("NOT array_contains(starts, probe_start)")
        .withColumn("left_out", F.size("starts"))
        .drop("starts")
    )
