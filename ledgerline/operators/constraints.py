"""Validation of key, not-null and check constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.selection import explode_matching_conditions, union_all
from ledgerline.tables import Table


class ConstraintError(ValueError):
    """Raised when rows violate constraints. `violations` maps each failed rule to its row count."""

    def __init__(self, table: Table, violations: dict[str, int]) -> None:
        super().__init__(f"rows for {table.name} break its constraints: {violations}")
        self.violations = violations


def violations(df: DataFrame, table: Table, within: Sequence[str] = ()) -> DataFrame:
    """Return ``rule_name`` and a ``violations`` count for each violated constraint of `table`.

    Uniqueness is checked separately for each group of the `within` columns.
    """
    failure_conditions = {
        f"{name}_not_null": f"{name} IS NULL" for name in (*table.key, *table.required)
    }
    failure_conditions |= {
        name: f"NOT ({condition})" for name, condition in table.checks.items()
    }
    violation_dfs = [
        explode_matching_conditions(df, failure_conditions, "rule_name").selectExpr(
            "rule_name", "1L AS count"
        )
    ]
    for columns in (table.key, *[(name,) for name in table.unique]):
        grouped = df.dropna(subset=list(columns)).groupBy(*columns, *within)
        duplicates = grouped.count().filter("count > 1")
        violation_dfs.append(
            duplicates.selectExpr(f"'{'_'.join(columns)}_unique' AS rule_name", "count")
        )
    return (
        union_all(violation_dfs)
        .groupBy("rule_name")
        .agg(F.sum("count").alias("violations"))
    )


def require_valid(df: DataFrame, table: Table, within: Sequence[str] = ()) -> None:
    """Raise `ConstraintError` if `df` violates any constraint of `table`."""
    violation_counts = dict(violations(df, table, within).collect())
    if violation_counts:
        raise ConstraintError(table, violation_counts)
