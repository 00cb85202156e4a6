"""Helpers for building parsers as a sequence of projections.

Values that later expressions reuse are stored in intermediate columns, so they are computed once
per row. Steps are plain column expressions, so a parser can build them once and reuse them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Steps = Sequence[dict[str, Column]]


def apply_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Add each step's columns in order, then drop the temporary ones prefixed with ``_``."""
    temp_cols = [name for step in steps for name in step if name.startswith("_")]
    return reduce(DataFrame.withColumns, steps, df).drop(*temp_cols)


def build_case_when(cases: Iterable[tuple[Column, Column | str | float]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Callers can chain ``otherwise`` onto it."""
    return reduce(lambda acc, case: acc.when(*case), cases, F.when(F.lit(False), None))
