"""Maintain the company dimension as SCD Type 1: current attributes only, with no history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.text import has_text
from ledgerline.jobs.landing import land_company_files
from ledgerline.jobs.merging import merge
from ledgerline.operators.sequences import OrderedGroups
from ledgerline.plans import gold, matching, silver
from ledgerline.plans.model import MasterData
from ledgerline.runtime import run_concurrently
from ledgerline.sources.scratch import scratch_scope, store
from ledgerline.sources.warehouse import Warehouse


def load_company_list(warehouse: Warehouse, master: MasterData) -> None:
    """Upsert the company list into the dimension and record names displaced by key collisions."""
    displaced_df = gold.assign_company_keys(master.typed_companies).join(
        master.dim_company, ["company_key", "company_name"], "left_anti"
    )
    with scratch_scope(warehouse.spark), warehouse.transaction():
        run_concurrently(
            warehouse.spark,
            lambda: merge(warehouse, tables.DIM_COMPANY, master.dim_company),
            lambda: warehouse.replace(tables.DISPLACED_NAMES, displaced_df),
        )


def apply_company_files(
    warehouse: Warehouse, files_df: DataFrame, master: MasterData
) -> DataFrame:
    """Ingest JSON files, upsert their companies and return the dimension rows that were written.

    Uses each company's latest record across all ingested files, so a late-arriving file cannot
    overwrite newer data.
    """
    land_company_files(warehouse, files_df)
    typed_df = silver.typed_companies(_read_valid_entries(warehouse))
    standardized_df = master.taxonomy.with_code(typed_df, "industry", "industry_std")
    with scratch_scope(warehouse.spark):
        latest_df = gold.companies(
            standardized_df, master.settings, order=tables.ARRIVAL_ORDER
        )
        return merge(warehouse, tables.DIM_COMPANY, latest_df)


def read_company_list(warehouse: Warehouse) -> DataFrame:
    """Read the company list from bronze: metadata rows, then valid file records in arrival order.

    ``source_row_num`` is the row's position in the combined list.
    """
    metadata_df = warehouse.read(tables.BRONZE_COMPANY_METADATA)
    if not warehouse.has(tables.BRONZE_COMPANIES):
        return metadata_df
    (max_row_num,) = metadata_df.agg(F.zeroifnull(F.max("source_row_num"))).first()
    valid_df = _read_valid_entries(warehouse).withColumn("offset", F.lit(max_row_num))
    ordered_groups = OrderedGroups(valid_df, ["offset"], tables.ARRIVAL_ORDER)
    numbered_df = ordered_groups.numbered(ordered_groups.rows, "position").withColumn(
        "source_row_num", F.col("offset") + F.col("position")
    )
    return store(metadata_df.unionByName(tables.COMPANY_METADATA.public(numbered_df)))


def get_effective_aliases(warehouse: Warehouse, configured_df: DataFrame) -> DataFrame:
    """Merge the configured aliases with the warehouse's approved aliases, which take precedence."""
    base_df = tables.COMPANY_ALIASES.public(configured_df, "false AS is_approved")
    return matching.merge_aliases(
        base_df, warehouse.read(tables.STORED_ALIASES).filter("is_approved")
    )


def with_approved_aliases(warehouse: Warehouse, master: MasterData) -> MasterData:
    """Return `master` with the warehouse's approved aliases applied (see `get_effective_aliases`)."""
    if not warehouse.has(tables.STORED_ALIASES):
        return master
    return replace(master, aliases=get_effective_aliases(warehouse, master.aliases))


def _read_valid_entries(warehouse: Warehouse) -> DataFrame:
    bronze_df = warehouse.read(tables.BRONZE_COMPANIES)
    return bronze_df.filter(F.isnull("missing_fields") & has_text("company_name"))
