"""String helpers for trimming, blank handling, integer parsing, and label and name normalization."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's default trim only removes U+0020.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
SPACE = r"\p{IsWhite_Space}"

# Casting to double also accepts "5d", "0x1p3" and "inf", so validate strings against this first.
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DECIMAL_PARTS_PATTERN = r"(?=[\d.])(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?"


def any_of(words: Iterable[str]) -> str:
    """Build a regex that matches any one of the words literally."""
    return "(?:" + "|".join(re.escape(word) for word in words) + ")"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return true for a non-blank string, false for a blank one and null for null."""
    text = F.col(text) if isinstance(text, str) else text
    # Fast path: most strings start with a visible ASCII character and do not need decoding.
    return text.between("!", "~") | text.rlike(r"\P{IsWhite_Space}")


@cache
def blank_to_null(col_name: str) -> Column:
    """Replace blank values in the column with null, leaving other values untrimmed."""
    column = F.col(col_name)
    return F.when(has_text(column), column)


def article_ref() -> Column:
    """Return an article's natural key across batches: its trimmed id, or null if blank."""
    return F.nullif(trimmed("article_id"), F.lit(""))


def parse_integer(text: Column | str) -> Column:
    """Parse a decimal string as a 32-bit int: ``2006.0`` is 2006; ``3.5`` and ``12,400`` are null."""
    numeric_text = F.regexp_extract(
        text, rf"\A{SPACE}*+({DECIMAL_PATTERN}){SPACE}*+\z", 1
    )
    # Null out non-matches before casting, because each try_cast failure costs an exception.
    number = F.nullif(numeric_text, F.lit("")).cast("double")
    # A double would round 411.99999999999999999, so check the digits for a fractional part.
    int_part, frac_part, exponent = (
        F.regexp_extract(text, DECIMAL_PARTS_PATTERN, n) for n in (1, 2, 3)
    )
    digit_count = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    decimal_pos = F.length(int_part) + F.zeroifnull(
        F.nullif(exponent, F.lit("")).cast("double")
    )
    is_integer = ~F.regexp_like(text, F.lit("[.eE]")) | (
        digit_count <= F.greatest(decimal_pos, F.lit(0))
    )
    return F.when(is_integer, number.try_cast("int"))


def is_true(text: Column | str) -> Column:
    """Check whether the trimmed string is "true", ignoring case; ``yes`` and ``1`` are false."""
    return F.lower(trimmed(text)) == "true"


def normalize_label(label: Column | str) -> Column:
    """Lowercase and trim a category label and collapse whitespace; null becomes an empty string."""
    return F.coalesce(
        F.trim(F.regexp_replace(F.lower(label), f"{SPACE}+", " ")), F.lit("")
    )


def normalize_company_key(name: Column | str) -> Column:
    """Normalize a company name to lowercase ASCII alphanumerics, keeping any legal suffix."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]+", "")


def normalize_match_name(name: Column | str, legal_suffixes: Iterable[str]) -> Column:
    """Like `normalize_company_key`, but also strip one trailing legal suffix after whitespace."""
    strip_pattern = rf"{SPACE}{any_of(legal_suffixes)}\z|[^a-z0-9]"
    return F.regexp_replace(F.lower(trimmed(name)), strip_pattern, "")


def to_comma_separated(values: Column) -> Column:
    """Sort an array of strings and join it with commas; return null if the array is empty."""
    return F.when(F.size(values) > 0, F.array_join(F.sort_array(values), ","))
