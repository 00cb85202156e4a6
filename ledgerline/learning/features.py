"""Shared model helpers: word tokenization and a deterministic, key-based train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys are uniformly distributed hex digests, so these leading digits hold out 3/16 of the rows.
HOLDOUT_DIGITS = ("0", "1", "2")
TRAIN, HOLDOUT = "train", "holdout"


def tokenize_words(text_col: str) -> Column:
    """Extract lowercase alphanumeric tokens in any script. Null text yields an empty array."""
    lowercased = F.lower(F.coalesce(text_col, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def data_split(key_col: str, is_unlabelled: Column, unlabelled_split: str) -> Column:
    """Assign each row to ``train`` or ``holdout``, or to `unlabelled_split` if it has no label."""
    is_holdout = F.substring(key_col, 1, 1).isin(*HOLDOUT_DIGITS)
    return (
        F.when(is_unlabelled, unlabelled_split)
        .when(is_holdout, HOLDOUT)
        .otherwise(TRAIN)
    )
