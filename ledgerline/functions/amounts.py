"""Parse free-text amounts, such as ``$5.2B``, ``41M USD`` or ``€1M - €2M``, into whole US dollars."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.steps import Steps, apply_steps, build_case_when
from ledgerline.functions.text import DECIMAL_PATTERN, SPACE, any_of, trimmed
from ledgerline.settings import DEFAULT_SETTINGS, Settings

RANGE_SEPARATOR = " - "
BIGINT_BOUND = 2.0**63


def with_amount(
    df: DataFrame, input_col: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the monetary amounts in the string column `input_col` without dropping any rows.

    Adds ``arr_status`` (ok, missing, not_disclosed or unparseable), ``currency_inferred`` and, for
    ok rows, ``arr_usd``, ``parse_method``, ``source_currency`` and ``fx_rate_applied``. The bounds
    of a range are converted separately and averaged; the right bound determines the reported
    currency. The USD amount is rounded once, half to even.
    """
    return apply_steps(df, _amount_parsing_steps(input_col, settings))


@lru_cache(maxsize=16)
def _amount_parsing_steps(input_col: str, settings: Settings) -> Steps:
    text = F.lower(F.coalesce(input_col, F.lit("")))
    if settings.read_leading_usd:
        text = F.regexp_replace(text, rf"\A({SPACE}*+)usd", r"$1\$")
    lower_text = F.col("_lowered")
    trimmed_text = F.col("_word")
    usd_amount = F.col("_dollars")

    # Spark compiles the split pattern for every row, so only split ranges. The lambda also forces
    # codegen to start a new method; a single method for all parsers is too large to JIT-compile.
    bounds = F.when(
        lower_text.contains(RANGE_SEPARATOR), F.split(lower_text, RANGE_SEPARATOR, 2)
    )
    is_range = F.isnotnull("_ends")
    left_steps = _usd_conversion_steps("_left", settings)
    right_steps = _usd_conversion_steps("_right", settings)
    midpoint = (F.col("_left_usd") + F.col("_right_usd")) / 2
    status = (
        F.when(trimmed_text.isin(*settings.missing_words), "missing")
        .when(trimmed_text.isin(*settings.undisclosed_words), "not_disclosed")
        .when((usd_amount >= -BIGINT_BOUND) & (usd_amount < BIGINT_BOUND), "ok")
        .otherwise("unparseable")
    )
    is_valid = F.col("currency_inferred")
    return (
        {"_lowered": text},
        {"_word": trimmed(lower_text), "_ends": F.transform(bounds, trimmed)},
        {
            "_left": F.get("_ends", 0),
            "_right": F.coalesce(F.get("_ends", 1), trimmed_text),
        },
        *[
            {**left_step, **right_step}
            for left_step, right_step in zip(left_steps, right_steps)
        ],
        {"_dollars": F.rint(F.when(is_range, midpoint).otherwise(F.col("_right_usd")))},
        {"arr_status": status},
        {"currency_inferred": F.col("arr_status") == "ok"},
        {
            "arr_usd": F.when(is_valid, usd_amount.cast("bigint")),
            "parse_method": F.when(is_valid & is_range, "range_midpoint").when(
                is_valid, "single"
            ),
            "source_currency": F.when(
                is_valid, F.coalesce("_right_marked", F.lit("USD"))
            ),
            "fx_rate_applied": F.when(is_valid, F.col("_right_rate")),
        },
    )


def _usd_conversion_steps(col_name: str, settings: Settings) -> Steps:
    """Build the steps that convert the trimmed column `col_name` to ``<col_name>_usd``.

    An amount is a number with optional commas, an optional scale word, and optionally either a
    leading currency symbol or a trailing USD. Any other value yields null.
    """
    value = F.col(col_name)
    symbol_currency = F.col(f"{col_name}_marked")
    quantity = F.col(f"{col_name}_quantity")
    number = F.col(f"{col_name}_number")
    symbols = settings.currency_signs
    rates = settings.fx_rates
    scales = settings.scale_words

    currency = build_case_when(
        (value.startswith(symbol.lower()), code) for symbol, code in symbols.items()
    )
    rate = build_case_when(
        (symbol_currency == code, float(rates[code])) for code in rates
    )
    without_symbol = F.substr(value, F.lit(2))
    without_code = F.regexp_replace(value, r"usd\z", "")
    cleaned = F.replace(
        F.when(symbol_currency.isNull(), without_code).otherwise(without_symbol),
        F.lit(","),
    )
    pattern = rf"\A{SPACE}*+({DECIMAL_PATTERN}){SPACE}*+{any_of(scales)}?{SPACE}*+\z"
    longest_first = sorted(scales, key=len, reverse=True)
    scale = build_case_when(
        (quantity.contains(word), float(scales[word])) for word in longest_first
    )
    usd_amount = (
        number.cast("double") * scale.otherwise(1.0) * F.col(f"{col_name}_rate")
    )
    return (
        {f"{col_name}_marked": currency},
        {
            f"{col_name}_quantity": cleaned,
            f"{col_name}_rate": rate.otherwise(float(rates["USD"])),
        },
        {f"{col_name}_number": F.regexp_extract(quantity, pattern, 1)},
        {f"{col_name}_usd": F.when(number != "", usd_amount)},
    )
