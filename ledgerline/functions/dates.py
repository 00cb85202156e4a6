"""Detect and parse six date formats without raising on invalid values."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.steps import Steps, apply_steps, build_case_when
from ledgerline.functions.text import SPACE, trimmed

# The regex that a trimmed string must fully match to belong to each format family.
# A space in a pattern matches one or more whitespace characters.
DATE_FAMILY_PATTERNS = {
    "iso_date": r"\d{4}-\d{2}-\d{2}",
    "iso_datetime_z": r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z",
    "day_month_year_spaced": r"\d{1,2} [A-Za-z]{3,9} \d{4}",
    "long_form_comma": r"[A-Za-z]{3,9} \d{1,2}, \d{4}",
    "slash_numeric": r"\d{1,2}/\d{1,2}/\d{4}",
    "dash_numeric_2digit": r"\d{1,2}-\d{1,2}-\d{4}",
}
NUMERIC_FAMILIES = ("slash_numeric", "dash_numeric_2digit")
NUMERIC_PREFIX_PATTERN = rf"\A{SPACE}*+\d\d?[/-]"
ABOVE_TWELVE_PATTERN = r"(?:1[3-9]|[2-9]\d)"
UTC_TIME_PATTERN = r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"


def with_date_family(df: DataFrame, input_col: str) -> DataFrame:
    """Detect the date format of the string column `input_col`, the first phase of date parsing.

    Adds the trimmed ``date_text`` and its ``date_family``, which is null for an unknown format. For
    numeric families, ``first_is_day`` and ``second_is_day`` flag whether that component exceeds 12.
    """
    return apply_steps(df, _format_detection_steps(input_col))


def with_parsed_date(classified_df: DataFrame) -> DataFrame:
    """Parse the dates classified by `with_date_family`, using the batch's ``convention`` column.

    Sets ``published_date``, ``date_status`` and ``date_convention_used``. The day/month order of a
    numeric date is inferred from its components when unambiguous, and otherwise falls back to the
    convention. Under ``split``, ambiguous dates are parsed day first and flagged
    ``ambiguous_resolved``.
    """
    temp_cols = ("convention", "date_text", "first_is_day", "second_is_day")
    return apply_steps(classified_df, _date_parsing_steps()).drop(*temp_cols)


def calendar_parts(date_col: str, prefix: str) -> dict[str, Column]:
    """Return ``<prefix>_year``, ``<prefix>_quarter`` and ``<prefix>_month`` columns for a date."""
    return {
        f"{prefix}_year": F.year(date_col),
        f"{prefix}_quarter": F.quarter(date_col),
        f"{prefix}_month": F.month(date_col),
    }


def quarter_end(date_col: Column | str) -> Column:
    """Return the last day of a date's calendar quarter."""
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2))


@cache
def _format_detection_steps(input_col: str) -> Steps:
    text = F.col("date_text")
    is_numeric = F.col("date_family").isin(*NUMERIC_FAMILIES)
    patterns = {
        name: pattern.replace(" ", f"{SPACE}++")
        for name, pattern in DATE_FAMILY_PATTERNS.items()
    }
    family = build_case_when(
        (text.rlike(rf"\A{pattern}\z"), name) for name, pattern in patterns.items()
    )
    return (
        {"date_text": trimmed(input_col)},
        {"date_family": family},
        {
            "first_is_day": F.when(
                is_numeric, text.rlike(rf"\A{ABOVE_TWELVE_PATTERN}")
            ),
            "second_is_day": F.when(
                is_numeric, text.rlike(rf"\A\d+\D{ABOVE_TWELVE_PATTERN}")
            ),
        },
    )


@cache
def _date_parsing_steps() -> Steps:
    text, family, order, normalized_col = map(
        F.col, ("date_text", "date_family", "_order", "_words")
    )
    inferred_order = F.when(F.col("first_is_day"), "day_first").when(
        F.col("second_is_day"), "month_first"
    )
    # Strip only valid times, so invalid ones fail to parse. Reject year 0000, which Spark accepts.
    date_only = F.when(
        family == "iso_datetime_z", F.regexp_replace(text, UTC_TIME_PATTERN, "")
    )
    should_parse = family.isNotNull() & ~text.contains("0000")
    normalized_expr = F.when(
        should_parse, F.regexp_replace(date_only.otherwise(text), r"\W+", " ")
    )
    formats = (
        (family.startswith("iso"), "yyyy M d"),
        (family == "day_month_year_spaced", "d MMM yyyy"),
        (family == "long_form_comma", "MMMM d yyyy"),
        (order == "month_first", "M d yyyy"),
        (order.isNotNull(), "d M yyyy"),
    )
    parsed_date = build_case_when(
        (cond, F.try_to_date(normalized_col, fmt)) for cond, fmt in formats
    )
    is_invalid = F.isnull("published_date")
    is_ambiguous = order == "split"
    status = (
        F.when(is_invalid, "invalid")
        .when(is_ambiguous, "ambiguous_resolved")
        .otherwise("parsed")
    )
    return (
        {
            "_order": inferred_order.otherwise(F.col("convention")),
            "_words": normalized_expr,
        },
        {"published_date": parsed_date},
        {"date_status": status, "date_convention_used": F.when(~is_invalid, order)},
    )
