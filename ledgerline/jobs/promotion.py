"""Evolve the silver and article dimension schemas by promoting new source columns."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerline import tables
from ledgerline.jobs.merging import merge
from ledgerline.operators.key_sets import KeySet
from ledgerline.operators.merge import MergeRule
from ledgerline.plans.promoted import KINDS, with_promoted
from ledgerline.runtime import run_concurrently
from ledgerline.sources.scratch import scratch_scope, store
from ledgerline.sources.warehouse import Warehouse

PROMOTION_TABLES = (tables.SILVER_ARTICLES, tables.DIM_ARTICLE)
BACKFILL_RULE = MergeRule(inserts=False)


class SchemaChangeError(ValueError):
    """Raised when a new column is invalid or would alter or shadow an existing column."""


def promote_columns(warehouse: Warehouse, column_kinds: Mapping[str, str]) -> list[str]:
    """Promote header fields to columns of the given `KINDS` and return the newly added names.

    Each existing row is backfilled from its bronze source record, and later loads also populate the
    columns. Only files containing a row that receives a value are rewritten. Previously promoted
    columns are never dropped. Raises `SchemaChangeError` without making changes if a name conflicts
    with another column or was already promoted with a different kind.
    """
    new_types = _resolve_new_column_types(warehouse, column_kinds)
    if not new_types:
        return []
    record_key = list(tables.ARRIVAL_ORDER)
    with scratch_scope(warehouse.spark), warehouse.transaction():
        bronze = warehouse.read(tables.BRONZE_ARTICLES).select(
            *record_key, "added_cells"
        )
        updates = with_promoted(bronze, new_types).drop("added_cells")
        updates = store(updates.dropna(how="all", subset=list(new_types)))
        for table in PROMOTION_TABLES:
            warehouse.add_columns(table, new_types)

        def build_article_updates() -> DataFrame:
            article_keys = warehouse.read(tables.DIM_ARTICLE).select(
                *tables.DIM_ARTICLE.key, *record_key
            )
            return (
                KeySet(updates, record_key)
                .within(article_keys)
                .join(updates, record_key)
            )

        run_concurrently(
            warehouse.spark,
            lambda: merge(warehouse, tables.SILVER_ARTICLES, updates, BACKFILL_RULE),
            lambda: merge(
                warehouse, tables.DIM_ARTICLE, build_article_updates(), BACKFILL_RULE
            ),
        )
    return list(new_types)


def _resolve_new_column_types(
    warehouse: Warehouse, column_kinds: Mapping[str, str]
) -> dict[str, str]:
    promoted = warehouse.added_columns(tables.SILVER_ARTICLES)
    base_cols = [
        name
        for table in (tables.BRONZE_ARTICLES, *PROMOTION_TABLES)
        for name in table.types
    ]
    # Header names are case-sensitive, but column names are not.
    used_names = {name.lower() for name in (*base_cols, *promoted, "updated_at")}
    new_types = {}
    for name, kind in column_kinds.items():
        if kind not in KINDS:
            raise SchemaChangeError(
                f"{name}: the kind must be one of {', '.join(KINDS)}"
            )
        if promoted.get(name) == KINDS[kind]:
            continue
        if name.lower() in used_names:
            raise SchemaChangeError(
                f"{name} would replace or retype an existing column"
            )
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise SchemaChangeError(
                f"{name!r} is not made of letters, digits and underscores"
            )
        used_names.add(name.lower())
        new_types[name] = KINDS[kind]
    return new_types
