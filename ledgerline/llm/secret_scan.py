"""Finding and redacting secrets, in native expressions only.

Three rules find secrets of known shape. Besides, every token is scored by two character Markov
chains, one of random strings and one of ordinary identifiers, and is a secret if the first explains
it much better. A short token fails only for lack of evidence.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import bounded_sample, text_of
from ledgerline.llm.expressions import (
    gaps_between,
    let,
    merge_spans,
    prefix_sums,
    substrings,
)

SEPARATORS = "+/_-"
ALPHABET = string.ascii_letters + string.digits + SEPARATORS
TOKEN_CLASS = "A-Za-z0-9+/_-"
# Stand-ins for the characters of the alphabet, whose codes count up from 1.
STATES = "".join(chr(1 + state) for state in range(len(ALPHABET)))

# The kinds of span, in the order that settles ties.
SECRET_KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"

# The alphabets that generated keys are commonly drawn from.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
)
# Common parts of names in program code, which a corpus of prose may lack.
CODE_WORDS = """
    abstract account add address application archive async backup balance buffer build cache
    callback check class client column config connection context controller count create current
    customer data default delete dependency display document download element error event exception
    export factory field file filter find format function get global group handler header http image
    index input instance item java job json key layout length library list load lock manager map
    maximum message method minimum model module name network number object option output package
    page parse path payment policy project property provider public query queue read request
    response result review schema search server service session set size source start state storage
    string support system table test thread timeout type update user util validate value version
    view window worker
""".split()


@dataclass(frozen=True)
class SecretModel:
    """For each pair of characters, the log of how much likelier the step is in a random string.

    A token is a secret if its ratios add up to `threshold`, and to `least_per_step` on average.
    """

    log_ratios: tuple[float, ...]
    threshold: float = 16.0
    least_per_step: float = 0.5

    def score(self, token: Column) -> Column:
        """The log-likelihood ratio of a token of two or more `ALPHABET` signs."""
        table = F.lit(np.array(self.log_ratios))

        def summed(states: Column) -> Column:
            def state(at: Column) -> Column:
                return F.ascii(F.substring(states, at, 1).cast("string")) - 1

            return F.aggregate(
                F.sequence(F.lit(1), F.length(states) - 1),
                F.lit(0.0),
                lambda so_far, at: so_far
                + table[state(at) * len(ALPHABET) + state(at + 1)],
            )

        return let(F.translate(token, ALPHABET, STATES).cast("binary"), summed)

    def is_random(self, token: Column) -> Column:
        """Whether such a token is a secret."""
        bar = F.greatest(
            F.lit(self.threshold), (F.octet_length(token) - 1) * self.least_per_step
        )
        return self.score(token) >= bar


def train_secret_model(samples: DataFrame, smoothing: float = 0.5) -> SecretModel:
    """Fit both chains to strings (``sample``) labelled as random or not (``is_secret``).

    Rows with a null and steps outside `ALPHABET` are ignored; repeated rows count each time.
    Without samples all ratios are 0, and only the rules find secrets. Whatever the samples are, a
    repeated character never counts as evidence of randomness.
    """
    pairs = F.regexp_extract_all("sample", F.lit(f"(?=([{TOKEN_CLASS}]{{2}}))"), 1)
    steps = samples.select(
        F.col("is_secret").cast("boolean"), F.explode(pairs).alias("step")
    )
    counted = steps.dropna().groupBy("is_secret", "step").count().collect()
    seen = Counter()
    for is_secret, step, count in counted:
        seen[is_secret, step] += count
        seen[is_secret, step[0]] += count

    def log_chance(is_secret: bool, step: str) -> float:
        departures = seen[is_secret, step[0]] + smoothing * len(ALPHABET)
        return math.log((seen[is_secret, step] + smoothing) / departures)

    def log_ratio(step: str) -> float:
        ratio = log_chance(True, step) - log_chance(False, step)
        return min(ratio, 0.0) if step[0] == step[1] else ratio

    return SecretModel(
        tuple(log_ratio("".join(step)) for step in product(ALPHABET, repeat=2))
    )


def bootstrap_samples(
    docs: DataFrame, documents: int = 500, generated: int = 10_000
) -> DataFrame:
    """Labelled samples for a corpus that has none.

    Ordinary are the words of a sample of at most `documents` texts, names compounded from them
    and from `CODE_WORDS`, and lines of `SEPARATORS` as in rules and table borders. Secret are
    `generated` strings drawn evenly from `KEY_ALPHABETS`.
    """
    texts = bounded_sample(docs.select("doc_id", "text"), documents, ["doc_id", "text"])
    found = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/])[A-Za-z][a-z]+(?![\w+/])"), 0
    )
    draws = docs.sparkSession.range(generated)
    words = texts.select(F.explode(found).alias("word")).distinct()
    words = words.select("word", F.xxhash64("word").alias("id")).union(
        draws.select(_deterministic_choice(CODE_WORDS, F.lit("word")), "id")
    )
    spellings = F.array("word", F.upper("word"), _generate_identifier(F.lower("word")))
    ordinary = words.select(
        F.explode(spellings).alias("sample"), F.lit(False).alias("is_secret")
    )
    borders = draws.filter("id % 25 = 0").select(
        _random_string([SEPARATORS]), F.lit(False)
    )
    return ordinary.union(borders).union(
        draws.select(_random_string(KEY_ALPHABETS), F.lit(True))
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_matches: bool = False
) -> DataFrame:
    """`docs` plus ``secrets``: the ``kind``, ``start`` and ``end`` of each, in code points.

    Spans are ordered by start and then by `KINDS`; those of different kinds may overlap. An
    ``assign`` span is the assigned value or, with `whole_matches`, runs from the keyword to the end
    of that value. A null or empty text has none, texts of any length are read whole, and each row
    is judged alone, repeated or not. An empty table gives no rows.
    """
    return docs.withColumn(
        "secrets", _find_secret_spans(text_of(docs), model, whole_matches)
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, mark: str = "[SECRET]"
) -> DataFrame:
    """`docs` with `mark` in place of each run of secret text. Other texts, null included, stay."""
    text = docs["text"]

    def redacted(spans: Column) -> Column:
        left = substrings(text, gaps_between(merge_spans(spans), F.length(text)))
        return F.when(F.size(spans) > 0, F.array_join(left, mark)).otherwise(text)

    return docs.withColumn(
        "text", let(_find_secret_spans(text_of(docs), model), redacted)
    )


def _find_secret_spans(
    text: Column, model: SecretModel, whole_matches: bool = False
) -> Column:
    def assigned_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return F.when(
            length >= MIN_ASSIGNED_VALUE_LENGTH,
            F.length(match) if whole_matches else length,
        )

    def length_if_random(token: Column) -> Column:
        return F.when(model.is_random(token), F.length(token))

    # Finding the places of all tokens is costly, and most texts have no random one.
    token = f"[{TOKEN_CLASS}]{{2,}}"
    distinct = F.array_distinct(F.regexp_extract_all(text, F.lit(token), 0))
    has_random = F.exists(distinct, lambda one: model.is_random(one))
    random = F.when(
        has_random, _find_pattern_spans(text, "random", token, length_if_random)
    )
    spans = F.concat(
        _find_pattern_spans(text, "assign", ASSIGNMENT_PATTERN, assigned_length),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN, F.length),
        _find_pattern_spans(text, "hex", HEX_STRING_PATTERN, F.length),
        random.otherwise(F.array()),
    )
    return F.transform(
        F.sort_array(spans),
        lambda one: F.struct(
            *[one[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """The last `secret_length` characters of each match; a null length drops the match."""

    def located(match: Column, end: Column) -> Column:
        return F.struct(
            (end - secret_length(match)).alias("start"),
            F.lit(SECRET_KINDS.index(kind)).alias("order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )

    def all_located(matches: Column) -> Column:
        before = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            before, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.when(F.size(matches) > 0, prefix_sums(strides)).otherwise(F.array())
        return F.filter(
            F.zip_with(matches, ends, located), lambda one: one["start"].isNotNull()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), all_located)


def _deterministic_randint(purpose: Column, bound: Column | int) -> Column:
    """A repeatable number below `bound` for the row's ``id``."""
    return F.pmod(F.xxhash64("id", purpose), bound).cast("int")


def _deterministic_choice(choices: Sequence[str], purpose: Column) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[
        _deterministic_randint(purpose, len(choices))
    ]


def _generate_identifier(word: Column) -> Column:
    """`word` joined with code words in one of the usual styles, now and then with a number."""
    number = F.when(
        _deterministic_randint(F.lit("numbered"), 5) == 0,
        _deterministic_randint(F.lit("number"), 3000).cast("string"),
    )
    parts = [
        _deterministic_choice(CODE_WORDS, F.lit("first")),
        word,
        _deterministic_choice(CODE_WORDS, F.lit("last")),
        number,
    ]
    titled = [F.initcap(part) for part in parts]
    styles = [
        *[F.concat_ws(separator, *parts) for separator in ("", "_", "-", "/")],
        F.concat_ws("/", parts[0], number, F.concat_ws("-", *parts[1:], number)),
        F.upper(F.concat_ws("_", *parts)),
        F.concat_ws("", *titled),
        F.concat_ws("", parts[0], *titled[1:]),
    ]
    return F.array(*styles)[_deterministic_randint(F.lit("style"), len(styles))]


def _random_string(alphabets: Sequence[str], length: int = 32) -> Column:
    def spelled(alphabet: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.lit(length)),
            lambda place: F.substring(
                alphabet, _deterministic_randint(place, F.length(alphabet)) + 1, 1
            ),
        )

    return F.array_join(
        let(_deterministic_choice(alphabets, F.lit("alphabet")), spelled), ""
    )
