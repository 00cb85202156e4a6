"""Parse date strings, inferring the day/month order for each batch.

An ambiguous date such as ``04/05/2021`` can only be resolved from the other dates in its batch.
Evidence is aggregated per batch and format, so replaying one batch gives the same dates as a full
replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import (
    NUMERIC_PREFIX_PATTERN,
    with_date_family,
    with_parsed_date,
)
from ledgerline.operators.joins import Lookup
from ledgerline.sources.scratch import store

CONVENTION_KEY = ("batch_id", "date_family")


def conventions(records_df: DataFrame, source_col: str = "published_date") -> DataFrame:
    """Infer the day/month convention per batch and date family, with record and evidence counts.

    A convention requires unanimous evidence. With no evidence or any conflicting record, the family
    is marked ``split``. Both apply only to numeric families. Unrecognized formats are counted under
    ``none``.
    """
    return (
        with_date_family(records_df, source_col)
        .groupBy("batch_id", F.expr("coalesce(date_family, 'none') AS date_family"))
        .agg(
            F.expr("count(*) AS record_count"),
            F.expr(
                "sum(int(first_is_day AND NOT second_is_day)) AS day_first_evidence"
            ),
            F.expr(
                "sum(int(second_is_day AND NOT first_is_day)) AS month_first_evidence"
            ),
        )
        .selectExpr(
            "*",
            """CASE WHEN day_first_evidence > 0 AND month_first_evidence = 0 THEN 'day_first'
                    WHEN month_first_evidence > 0 AND day_first_evidence = 0 THEN 'month_first'
                    WHEN day_first_evidence IS NOT NULL THEN 'split'
               END AS convention""",
        )
    )


def build_convention_lookup(
    records_df: DataFrame, source_col: str = "published_date"
) -> Lookup:
    """Build a materialized lookup of date conventions for `with_date` from complete batches.

    A convention depends only on which numeric dates occur, so dates are deduplicated before they
    are classified.
    """
    numeric_dates_df = (
        records_df.filter(F.col(source_col).rlike(NUMERIC_PREFIX_PATTERN))
        .select("batch_id", source_col)
        .distinct()
    )
    conventions_df = conventions(numeric_dates_df, source_col).select(
        *CONVENTION_KEY, "convention"
    )
    return Lookup(store(conventions_df), CONVENTION_KEY)


def with_date(
    records_df: DataFrame, source_col: str, convention_lookup: Lookup
) -> DataFrame:
    """Parse the date strings in `source_col` without dropping any rows.

    Sets ``published_date``, ``date_status``, ``date_family`` and ``date_convention_used``.
    """
    classified_df = with_date_family(records_df, source_col)
    return with_parsed_date(
        convention_lookup.onto(
            classified_df, spread_by=["source_file", "source_row_num"]
        )
    )
