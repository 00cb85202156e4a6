"""Compute connected components without collecting or broadcasting the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.components import contract_graph, remap_values
from ledgerline.sources.scratch import store


def merge_connected_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same ``group`` label to all groups connected by `edges` (``a``, ``b``)."""
    mappings, _ = contract_graph(edges)
    for mapping in mappings:
        members = store(remap_values(members, ["group"], mapping))
    return members
