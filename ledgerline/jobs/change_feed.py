"""Change data feed for replicating or auditing the results of merges, backfills and rebuilds.

A merge rewrites only the files that contain an updated key. Two versions of a table can therefore
differ only in the files they do not share, so shared files are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.row_changes import diff_rows
from ledgerline.sources.warehouse import Warehouse
from ledgerline.tables import Table


def read_changes_since(
    warehouse: Warehouse, table: Table, from_version: int, to_version: int | None = None
) -> DataFrame:
    """Return the net changes (see `diff_rows`) to a keyed table between two versions.

    `to_version` defaults to the current version. From version 0, every row is an insert. Audit
    columns are excluded, so upserting an identical row is not a change. A column added between the
    two versions is treated as null in the earlier one.
    """
    if not table.key:
        raise ValueError(f"{table.name} has no key by which its rows could be followed")
    old_snapshot = warehouse.as_of(from_version)
    new_snapshot = warehouse.as_of(
        warehouse.version if to_version is None else to_version
    )
    table_def = new_snapshot.declared(table)
    old_df = old_snapshot.read_beyond(table, new_snapshot)
    old_df = old_df.unionByName(
        table_def.empty(warehouse.spark), allowMissingColumns=True
    )
    new_df = new_snapshot.read_beyond(table, old_snapshot)
    return diff_rows(table_def.public(old_df), table_def.public(new_df), table.key)
