"""Apply approved company aliases to an existing warehouse without rereading source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.functions.text import has_text
from ledgerline.jobs import merging
from ledgerline.jobs.companies import get_effective_aliases, with_approved_aliases
from ledgerline.plans import changes, matching
from ledgerline.plans.model import MasterData
from ledgerline.sources.scratch import scratch_scope
from ledgerline.sources.warehouse import Warehouse


def approve_aliases(
    warehouse: Warehouse, approved_df: DataFrame, master: MasterData
) -> DataFrame:
    """Store each ``alias_name`` as a non-lossy alias of ``company_name`` for this and future runs.

    Only the approved names are rematched, and only records whose match changes are upserted into
    silver, the article dimension and the fact table. Bronze and the quarantine are unchanged.
    Returns `changes.rematch_effects` for those records, so a rerun returns no rows.

    Raises `ValueError` if an alias or company name is blank, and `ConstraintError` if one alias
    maps to multiple companies. Nothing is written in either case.
    """
    approved_df = approved_df.select("alias_name", "company_name").distinct()
    is_complete = has_text("alias_name") & has_text("company_name")
    if not approved_df.filter(~is_complete.eqNullSafe(True)).isEmpty():
        raise ValueError("an approved alias needs a name and a company")
    approved_df = approved_df.withColumns(
        {"is_lossy": F.lit(False), "is_approved": F.lit(True)}
    )

    merging.define_views(warehouse)
    old_fact_df = warehouse.read(tables.FACT)
    old_latest_df = warehouse.view(merging.LATEST_VIEW)
    with scratch_scope(warehouse.spark), warehouse.transaction():
        merged_df = matching.merge_aliases(
            get_effective_aliases(warehouse, master.aliases), approved_df
        )
        validated_df = merging.stage_and_validate(
            warehouse, tables.STORED_ALIASES, merged_df
        )
        warehouse.replace(tables.STORED_ALIASES, validated_df)

        silver_df = warehouse.read(tables.SILVER_ARTICLES)
        rematched_df = matching.find_rematched_rows(
            silver_df, approved_df, with_approved_aliases(warehouse, master).resolver
        )
        rematched_df = warehouse.upsert(tables.SILVER_ARTICLES, rematched_df)
        merging.merge_gold(
            warehouse, rematched_df, master, (tables.DIM_ARTICLE, tables.FACT)
        )
    return changes.rematch_effects(
        rematched_df,
        facts=(old_fact_df, warehouse.read(tables.FACT)),
        latest=(old_latest_df, warehouse.view(merging.LATEST_VIEW)),
    )
