"""Finds stored records affected by a new company list, checking each distinct raw name once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.keys import company_key
from ledgerline.operators.joins import Lookup, join_similar_sized
from ledgerline.plans.matching import NO_MATCH
from ledgerline.plans.model import MasterData
from ledgerline.sources.scratch import store
from ledgerline.tables import ARRIVAL_ORDER

MATCH_COLUMNS = ("company_name_raw", "company_name", "match_method")


def find_outdated_matches(
    silver: DataFrame, fact: DataFrame, master: MasterData
) -> DataFrame:
    """Return each outdated silver match (``_stored``) with its replacement (``_renewed``).

    A match is outdated and needs a merge if `master` resolves its raw name differently, or if an
    observation of its company has an age inconsistent with the founding year in `master`.
    """
    stored_matches = store(
        silver.select(F.struct(*MATCH_COLUMNS).alias("_stored")).distinct()
    )
    raw_names = stored_matches.select("_stored", "_stored.company_name_raw")
    resolved_names = master.resolver.resolve(raw_names, "company_name_raw")
    new_matches = join_similar_sized(
        raw_names, resolved_names.table, resolved_names.keys, spread_by=["_stored"]
    )
    new_matches = new_matches.fillna({"match_method": NO_MATCH})

    # Wrap the year in a struct to make comparisons null-safe.
    implied_year = F.expr(
        "struct(year(observed_date) - company_age_at_obs AS founded_year)"
    )
    year_bounds = F.min(implied_year).alias("low"), F.max(implied_year).alias("high")
    implied_year_ranges = fact.groupBy("company_key").agg(*year_bounds)
    founding_year_lookup = master.founding_years
    matches_with_year = join_similar_sized(
        new_matches,
        founding_year_lookup.table,
        founding_year_lookup.keys,
        spread_by=["_stored"],
    )
    matches_with_year = matches_with_year.withColumn(
        "company_key", company_key("company_name")
    )
    expected_year = F.struct("founded_year")
    return (
        join_similar_sized(
            matches_with_year,
            implied_year_ranges,
            ["company_key"],
            spread_by=["_stored"],
        )
        .withColumn("_renewed", F.struct(*MATCH_COLUMNS))
        .filter(
            F.expr("_renewed != _stored")
            | (F.col("low") != expected_year)
            | (F.col("high") != expected_year)
        )
        .select("_stored", "_renewed")
    )


def with_updated_match(silver: DataFrame, outdated_matches: DataFrame) -> DataFrame:
    """Return the silver rows in `outdated_matches` with their new match and ``_is_rematched`` flag."""
    keyed_records = silver.withColumn("_stored", F.struct(*MATCH_COLUMNS)).drop(
        *MATCH_COLUMNS
    )
    return (
        Lookup(outdated_matches, ["_stored"])
        .onto(keyed_records, spread_by=ARRIVAL_ORDER, how="inner")
        .selectExpr("*", "_renewed.*", "_renewed != _stored AS _is_rematched")
        .drop("_stored", "_renewed")
    )
