"""Unit tests for the cleaning transformations. Malformed inputs are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions import keys, text
from ledgerline.functions.amounts import with_amount
from ledgerline.plans import dates, gold
from ledgerline.plans.taxonomy import Taxonomy
from ledgerline.runtime import override_session_options
from ledgerline.settings import DEFAULT_SETTINGS, LEGAL_SUFFIXES, Settings


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "value string")


def evaluate_expression(spark, values, expression):
    return dict(texts(spark, values).select("value", expression).collect())


def collect_parsed_amounts(spark, values, settings=DEFAULT_SETTINGS):
    return {
        row.value: row
        for row in with_amount(texts(spark, values), "value", settings).collect()
    }


def collect_parsed_dates(spark, batches):
    rows = [
        (batch, "file", 0, value)
        for batch, values in batches.items()
        for value in values
    ]
    records_df = spark.createDataFrame(
        rows, "batch_id string, source_file string, source_row_num long, value string"
    )
    parsed_df = dates.with_date(
        records_df, "value", dates.build_convention_lookup(records_df, "value")
    )
    return {
        (row.batch_id, row.value): (
            row.published_date,
            row.date_status,
            row.date_convention_used,
        )
        for row in parsed_df.collect()
    }


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_amounts_to_integer_usd(spark, ansi):
    expected = {
        "$3.4B": 3_400_000_000,
        "$3.4 Billion": 3_400_000_000,
        "$3,400,000,000": 3_400_000_000,
        "41.0M usd": 41_000_000,
        "€1,200,000": 1_320_000,
        "£2M": 2_540_000,
        "¥450M": 3_000_000,
        "$4M - $7M": 5_500_000,
        "$10 - $20M": 10_000_005,
        "$2.5": 2,
        "$3.5": 4,
        "$0": 0,
        "-5M": -5_000_000,
        "9223372036854775808": None,
        "1e999": None,
    }
    with override_session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        assert {
            value: row.arr_usd
            for value, row in collect_parsed_amounts(spark, expected).items()
        } == expected


def test_unparsed_amount_has_status_and_null_values(spark):
    expected = {
        **dict.fromkeys([None, "", "\t", "N/A", " - ", "None"], "missing"),
        **dict.fromkeys([" NOT Disclosed", "undisclosed"], "not_disclosed"),
        **dict.fromkeys(
            ["eight figures", "$5M USD", "$500K", "$1M-$2M", "1 - 2 - 3", "nan", "5d"],
            "unparseable",
        ),
    }
    for value, row in collect_parsed_amounts(spark, expected).items():
        assert (row.arr_status, row.currency_inferred) == (expected[value], False)
        assert {
            row.arr_usd,
            row.parse_method,
            row.source_currency,
            row.fx_rate_applied,
        } == {None}


def test_amount_range_reports_currency_of_right_endpoint(spark):
    (row,) = collect_parsed_amounts(spark, ["€10M - £20M"]).values()
    assert (row.arr_usd, row.parse_method) == (18_200_000, "range_midpoint")
    assert (row.source_currency, row.fx_rate_applied) == ("GBP", 1.27)


def test_amount_parser_uses_custom_settings(spark):
    settings = Settings(
        fx_rates={"USD": 1, "INR": 0.012},
        currency_signs={"$": "USD", "₹": "INR"},
        scale_words={"k": 1000, "crore": 1e7},
        missing_words=["0"],
        read_leading_usd=True,
    )
    actual = collect_parsed_amounts(
        spark, ["₹5 crore", " USD 500K", "0", "$5M"], settings
    )
    assert [row.arr_usd or row.arr_status for row in actual.values()] == [
        600_000,
        500_000,
        "missing",
        "unparseable",
    ]


@pytest.mark.parametrize(
    "fields",
    [
        {"fx_rates": {"USD": 1}},
        {"currency_signs": {"US$": "USD"}},
        {"review_score": 0.95},
        {"medium_company_max": 1},
    ],
)
def test_rejects_invalid_settings(fields):
    with pytest.raises(ValueError):
        Settings(**fields)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_parses_unambiguous_dates_and_flags_invalid_dates(spark, zone):
    valid_dates = [
        "2023-03-09",
        " 2023-03-09T23:59:59Z",
        "9 mar 2023",
        "MARCH\t09,  2023",
    ]
    invalid_dates = [
        None,
        "2023/03/09",
        "2023-02-29",
        "9 March 2023",
        "Mar 9, 2023",
        "0000-03-09",
        "2023-03-09T24:00:00Z",
    ]
    with override_session_options(spark, {"spark.sql.session.timeZone": zone}):
        actual = collect_parsed_dates(spark, {"batch": valid_dates + invalid_dates})
    assert {actual["batch", value] for value in valid_dates} == {
        (date(2023, 3, 9), "parsed", None)
    }
    assert {actual["batch", value] for value in invalid_dates} == {
        (None, "invalid", None)
    }


def test_date_order_inference_requires_consistent_evidence_per_batch_and_format(spark):
    evidence = {
        "months": ["02/23/2023"],
        "days": ["30/02/2023"],
        "both": ["02/23/2023", "02/24/2023", "23/02/2023"],
        "dashes": ["02-23-2023"],
    }
    actual = collect_parsed_dates(
        spark, {batch: [*values, "04/05/2021"] for batch, values in evidence.items()}
    )
    assert {batch: actual[batch, "04/05/2021"] for batch in evidence} == {
        "months": (date(2021, 4, 5), "parsed", "month_first"),
        "days": (date(2021, 5, 4), "parsed", "day_first"),
        "both": (date(2021, 5, 4), "ambiguous_resolved", "split"),
        "dashes": (date(2021, 5, 4), "ambiguous_resolved", "split"),
    }
    assert actual["both", "02/23/2023"] == (date(2023, 2, 23), "parsed", "month_first")


def test_trim_and_blank_check_use_same_whitespace_characters(spark):
    chars_df = texts(spark, map(chr, range(0x3100)))
    for is_space in (text.trimmed("value") == "", ~text.has_text("value")):
        assert {row.value for row in chars_df.filter(is_space).collect()} == set(
            text.WHITE_SPACE
        )


def test_parse_integer_accepts_only_exact_int32_values(spark):
    expected = {"2006.0": 2006, " +1e3\t": 1000, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "3.5", "12,400", "500+", "5d", "", None])
    expected |= {"4120e-1": 412, ".5e1": 5, "0e-400": 0, "0.00": 0, "007.": 7}
    expected |= dict.fromkeys(["411.99999999999999999", "1e-400", "1e400", "15e-1"])
    assert evaluate_expression(spark, expected, text.parse_integer("value")) == expected


def test_name_normalization_strips_one_legal_suffix(spark):
    expected = {
        " Vel-Trix, Inc. ": "veltrix",
        "Veltrix Corp Ltd": "veltrixcorp",
        "Zinc": "zinc",
        " Inc.": "inc",
        "Åå": "",
    }
    assert (
        evaluate_expression(
            spark, expected, text.normalize_match_name("value", LEGAL_SUFFIXES)
        )
        == expected
    )


def test_labels_map_to_code_of_last_matching_entry(spark):
    category_map_df = spark.createDataFrame(
        [
            ("LATE", 5, ["shared "]),
            ("EARLY", 1, ["Big  Data", "Shared", None, ""]),
            ("NONE", 9, None),
        ],
        tables.CATEGORY_MAP.schema,
    )
    expected = {
        "\tBIG data": "EARLY",
        "Shared": "LATE",
        "BigData": "UNKNOWN",
        "": "UNKNOWN",
        None: "UNKNOWN",
    }
    assert (
        dict(
            Taxonomy(category_map_df)
            .with_code(texts(spark, expected), "value", "code", "value")
            .collect()
        )
        == expected
    )


def test_size_bands_include_their_upper_bounds(spark):
    expected = {
        "9999": "Small",
        "10000": "Medium",
        "30000": "Medium",
        "30001": "Large",
        None: None,
    }
    assert (
        evaluate_expression(
            spark,
            expected,
            gold.size_band(F.col("value").cast("int"), DEFAULT_SETTINGS),
        )
        == expected
    )


def test_keys_are_stable_namespaced_and_null_for_blanks(spark):
    actual = evaluate_expression(
        spark, ["Uber", " u-BER", "Uber Inc", " ", None], keys.company_key("value")
    )
    assert (
        actual["Uber"] == actual[" u-BER"] == "0053c79ac2b8060a" != actual["Uber Inc"]
    )
    assert actual[" "] is actual[None] is None

    key_funcs = (
        keys.company_key,
        keys.article_key,
        keys.observation_key,
        keys.value_hash,
    )
    assert len(
        set(
            texts(spark, ["a1"])
            .select(*[key_func("value") for key_func in key_funcs])
            .first()
        )
    ) == len(key_funcs)
