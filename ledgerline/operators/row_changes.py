"""Row-level change detection between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.key_sets import KeySet
from ledgerline.sources.scratch import store

# The default JSON formats have millisecond precision, which would hide smaller timestamp changes.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each changed key with a ``change_kind`` of ``inserted``, ``updated`` or ``deleted``.

    ``before`` and ``after`` hold the full rows, and ``changed_columns`` lists the columns that
    differ in an update. Both inputs must have the columns of `after_df` and unique, non-null keys.

    Each input is read twice. Rows are compared by hash first, so only changed rows are shuffled
    with their full values.
    """
    keys, columns = list(keys), after_df.columns
    row_struct = F.struct(*columns)
    before_col = F.col("before")
    after_col = F.col("after")
    row_hash = F.unhex(F.sha2(F.to_json(row_struct, LOSSLESS_JSON_OPTIONS), 256))
    hashes_df = before_df.select(*keys, row_hash.alias("before")).join(
        after_df.select(*keys, row_hash.alias("after")), keys, "full"
    )
    changed_keys = KeySet(
        store(hashes_df.filter(~before_col.eqNullSafe(after_col)).select(*keys)), keys
    )

    changed_before_df = changed_keys.within(before_df).select(
        *keys, row_struct.alias("before")
    )
    changed_after_df = changed_keys.within(after_df).select(
        *keys, row_struct.alias("after")
    )
    is_update = before_col.isNotNull() & after_col.isNotNull()
    change_kind = (
        F.when(is_update, "updated")
        .when(before_col.isNull(), "inserted")
        .otherwise("deleted")
    )
    changed_columns = [
        F.when(is_update & ~before_col[name].eqNullSafe(after_col[name]), name)
        for name in columns
    ]
    return changed_before_df.join(changed_after_df, keys, "full").select(
        *keys,
        change_kind.alias("change_kind"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        before_col,
        after_col,
    )
