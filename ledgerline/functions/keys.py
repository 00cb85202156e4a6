"""Deterministic surrogate keys and fingerprints.

Keys derive from source content and never from load order, so replaying a batch is idempotent.
Each key type has its own namespace. A null or blank natural key produces a null surrogate key,
which the table constraints then reject.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import has_text, normalize_company_key, trimmed

PART_SEPARATOR = "\x1f"
KEY_DIGITS = 16


def digest(namespace: str, *parts: Column | str) -> Column:
    """Return the first 16 hex digits of the MD5 hash of the namespace and parts."""
    hash_input = F.concat_ws(PART_SEPARATOR, F.lit(namespace), *parts)
    return F.substring(F.md5(hash_input), 1, KEY_DIGITS)


def company_key(name: Column | str) -> Column:
    """Return the company key, ignoring case, whitespace and punctuation but not legal suffixes."""
    return F.when(has_text(name), digest("company", normalize_company_key(name)))


def article_key(article_id: Column | str) -> Column:
    """Return the surrogate key for the article dimension."""
    return F.when(has_text(article_id), digest("article", trimmed(article_id)))


def observation_key(article_id: Column | str) -> Column:
    """Return the observation key. It excludes the amount, so a restatement overwrites the row."""
    return F.when(has_text(article_id), digest("arr_obs", trimmed(article_id)))


def quarantine_key(
    source_file: Column | str, row_num: Column | str, stage: Column | str
) -> Column:
    """Return a quarantined value's key, from its file, row number and the stage that rejected it."""
    return digest("quarantine", source_file, row_num, stage)


def value_hash(value: Column | str) -> Column:
    """Hash the trimmed value, so that a change in padding does not count as a restatement."""
    return digest("value", F.coalesce(trimmed(value), F.lit("")))


def row_fingerprint(cols: Iterable[Column | str]) -> Column:
    """Return the SHA-256 hash of the columns joined by ``|``, treating nulls as empty strings."""
    return F.sha2(F.array_join(F.array(*cols), "|", null_replacement=""), 256)
