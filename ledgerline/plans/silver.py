"""Silver layer: all ingested rows, typed, with a status column wherever parsing can fail."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ledgerline.functions import keys
from ledgerline.functions.text import blank_to_null, is_true, parse_integer
from ledgerline.plans.matching import NO_MATCH
from ledgerline.tables import ARRIVAL_ORDER, ARTICLE_FIELDS, COMPANY_FIELDS

PARSED_FIELDS = ("published_date", "category", "company_name", "revenue")

# SQL predicates on silver articles. A row can fail multiple stages; rows that fail none are fact
# table candidates. A candidate is valid if it also satisfies the fact table's constraints.
STAGE_FAILURE_CONDITIONS = {
    "arr_parse": "arr_status != 'ok'",
    "company_match": f"match_method = '{NO_MATCH}'",
    "date_parse": "date_status = 'invalid'",
}
IS_CANDIDATE = f"(NOT ({' OR '.join(STAGE_FAILURE_CONDITIONS.values())}))"
IS_VALID_OBSERVATION = f"({IS_CANDIDATE} AND article_id IS NOT NULL AND arr_usd > 0)"


def nullify_blanks(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty and whitespace-only values in `columns` with null."""
    return df.withColumns({name: blank_to_null(name) for name in columns})


def with_fingerprint(records: DataFrame) -> DataFrame:
    """Set blank article fields to null and add ``source_value_hash``, a hash of all ten fields."""
    return nullify_blanks(records, ARTICLE_FIELDS).withColumn(
        "source_value_hash", keys.row_fingerprint(ARTICLE_FIELDS)
    )


def build_record_keys(records: DataFrame) -> DataFrame:
    """Return each record's lineage, article and observation keys, and two content hashes."""
    return with_fingerprint(records).select(
        *ARRIVAL_ORDER,
        keys.article_key("article_id").alias("article_sk"),
        keys.observation_key("article_id").alias("arr_observation_id"),
        keys.value_hash("revenue").alias("value_hash"),
        "source_value_hash",
    )


def typed_companies(companies: DataFrame) -> DataFrame:
    """Parse founding year, employee count and public flag. Invalid values become null."""
    return nullify_blanks(companies, ("company_name", *COMPANY_FIELDS)).withColumns(
        {
            "founded_year": parse_integer("founded_year"),
            "employee_count": parse_integer("employee_count"),
            "is_public": is_true("is_public"),
        }
    )


def with_raw_fields(records: DataFrame) -> DataFrame:
    """Add the row fingerprint and rename the fields to be parsed to ``<field>_raw``.

    ``match_score`` and ``match_candidate`` stay null; near matches go to the review queue instead.
    """
    return (
        with_fingerprint(records)
        .withColumnsRenamed({name: f"{name}_raw" for name in PARSED_FIELDS})
        .selectExpr(
            "*", "double(NULL) AS match_score", "string(NULL) AS match_candidate"
        )
    )
