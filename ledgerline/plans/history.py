"""Change history across article deliveries, which the gold tables do not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import keys
from ledgerline.functions.text import article_ref, blank_to_null
from ledgerline.operators.selection import concat_matching_conditions
from ledgerline.operators.sequences import OrderedGroups
from ledgerline.operators.sizing import repartition_if_small
from ledgerline.plans import gold
from ledgerline.plans.silver import STAGE_FAILURE_CONDITIONS
from ledgerline.sources.scratch import store
from ledgerline.tables import ARR_HISTORY, ARRIVAL_ORDER, ARTICLE_FIELDS


def classify_redeliveries(records: DataFrame) -> DataFrame:
    """Classify each redelivered record by comparing it with the article's previous delivery.

    A record is ``resent`` if no field changed, ``amount_restated`` if the trimmed revenue text did,
    and ``edited`` otherwise. Fields are compared as 64-bit hashes to avoid shuffling article text.
    """
    field_hashes = F.array(
        *[F.xxhash64(blank_to_null(name)) for name in ARTICLE_FIELDS]
    )
    deliveries = (
        repartition_if_small(records, ARRIVAL_ORDER)
        .select(
            *ARRIVAL_ORDER,
            article_ref().alias("article_id"),
            "revenue",
            field_hashes.alias("fields"),
        )
        .filter("article_id IS NOT NULL")
    )
    groups = OrderedGroups(deliveries, ["article_id"], ARRIVAL_ORDER)
    change_conditions = {
        name: f"fields[{index}] != previous.fields[{index}]"
        for index, name in enumerate(ARTICLE_FIELDS)
    }
    return (
        groups.with_previous(
            groups.rows, {"previous": F.struct("batch_id", "revenue", "fields")}
        )
        .filter("previous IS NOT NULL")
        .select(
            *ARRIVAL_ORDER,
            "article_id",
            F.col("previous.batch_id").alias("previous_batch_id"),
            concat_matching_conditions(change_conditions).alias("changed_fields"),
            keys.value_hash("revenue").alias("value_hash"),
            keys.value_hash("previous.revenue").alias("previous_value_hash"),
        )
        .selectExpr(
            "*",
            """CASE WHEN changed_fields IS NULL THEN 'resent'
                    WHEN value_hash != previous_value_hash THEN 'amount_restated'
                    ELSE 'edited' END AS change_kind""",
        )
    )


def build_observation_versions(silver: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each observation, with validity ranges in batch ids.

    A new version starts whenever a valid record changes the company, date or amount.
    """
    tracked_columns = ["company_key", "observed_date", "arr_usd"]
    valid_observations = gold.to_observation_rows(gold.qualifying(silver))
    stored_observations = store(
        valid_observations.select(
            "arr_observation_id", *ARRIVAL_ORDER, *tracked_columns
        )
    )
    groups = OrderedGroups(stored_observations, ["arr_observation_id"], ARRIVAL_ORDER)
    version_starts = groups.with_previous(
        groups.rows, {"previous": F.struct(*tracked_columns)}
    ).filter(~F.struct(*tracked_columns).eqNullSafe(F.col("previous")))
    numbered = groups.numbered(version_starts, "version_num")
    versions = groups.with_previous(
        numbered, {"valid_to_batch": F.col("batch_id")}, backwards=True
    )
    return ARR_HISTORY.public(
        versions.selectExpr(
            "*", "batch_id AS valid_from_batch", "valid_to_batch IS NULL AS is_current"
        )
    )


def with_backfill_action(after: DataFrame, before: DataFrame) -> DataFrame:
    """Label each observation as inserted, replaced or unchanged by comparing its source record."""
    record_key = F.struct(*ARRIVAL_ORDER)
    previous_records = before.select(
        "arr_observation_id", record_key.alias("earlier_record")
    )
    action = (
        F.when(F.isnull("earlier_record"), "inserted")
        .when(record_key != F.col("earlier_record"), "replaced")
        .otherwise("unchanged")
    )
    return after.join(previous_records, "arr_observation_id", "left").withColumn(
        "backfill_action", action
    )


def find_stale_observations(silver: DataFrame) -> DataFrame:
    """Find observations whose latest delivery is invalid. They remain because merges never delete."""
    failure_conditions = {**STAGE_FAILURE_CONDITIONS, "not_positive": "arr_usd <= 0"}
    reason = F.coalesce(
        *[
            F.when(F.expr(condition), name)
            for name, condition in failure_conditions.items()
        ]
    )
    observation = F.struct(*ARRIVAL_ORDER, "article_id", "company_name", "arr_usd")
    return (
        silver.filter("article_id IS NOT NULL")
        .withColumns({"article": article_ref(), "reason": reason})
        .groupBy(F.xxhash64("article"), "article")
        .agg(
            F.max(F.when(F.isnull("reason"), observation)).alias("fact"),
            F.max(F.struct(*ARRIVAL_ORDER, "reason")).alias("latest"),
        )
        .filter("fact IS NOT NULL AND latest.reason IS NOT NULL")
        .select(
            keys.observation_key("fact.article_id").alias("arr_observation_id"),
            "fact.article_id",
            keys.company_key("fact.company_name").alias("company_key"),
            "fact.arr_usd",
            F.col("fact.batch_id").alias("fact_batch_id"),
            F.col("latest.batch_id").alias("latest_batch_id"),
            F.col("latest.reason").alias("stale_reason"),
        )
    )


def track_quarantine_resolution(silver: DataFrame) -> DataFrame:
    """Mark each quarantined value as ``repaired`` by a later delivery or still ``open``.

    A value whose record has no article id is ``untraceable``. ``failed_retries`` counts the later
    deliveries that failed the same stage before any repair.
    """
    # Give each record without an id its own group. The leading space avoids colliding with trimmed ids.
    group_key = F.coalesce(article_ref(), F.concat_ws(" ", F.lit(""), *ARRIVAL_ORDER))
    outcomes = store(
        silver.select(
            group_key.alias("article"),
            "article_id",
            *ARRIVAL_ORDER,
            *gold.FAILURE_REASON_COLUMNS.values(),
        )
    )
    groups = OrderedGroups(outcomes, ["article"], ARRIVAL_ORDER)
    repair_columns = {stage: f"{stage}_repair" for stage in STAGE_FAILURE_CONDITIONS}
    success_markers = {
        repair_columns[stage]: F.expr(
            f"IF({condition}, NULL, struct(from_last, batch_id))"
        )
        for stage, condition in STAGE_FAILURE_CONDITIONS.items()
    }
    numbered = groups.numbered(groups.rows, "from_last", backwards=True)
    with_next_success = groups.with_previous(numbered, success_markers, backwards=True)
    return (
        gold.get_latest_failures(with_next_success)
        .withColumn("repair", gold.column_for_failure_stage(repair_columns))
        .selectExpr(
            "quarantine_id",
            "article_id",
            "failure_stage",
            "batch_id",
            """CASE WHEN article_id IS NULL THEN 'untraceable'
                    WHEN repair IS NULL THEN 'open' ELSE 'repaired' END AS followup_state""",
            "repair.batch_id AS repaired_batch_id",
            "from_last - coalesce(repair.from_last, 0) - 1 AS failed_retries",
        )
    )
