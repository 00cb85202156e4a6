"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the member of its neighbourhood with the smallest hash. This
shrinks the graph by a constant factor regardless of topology, so even long chains converge in a
logarithmic number of iterations. Once the remaining edges fit in a single task, that task labels
their components.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import salted_join
from ledgerline.operators.sizing import hot_groups
from ledgerline.runtime import GROUP_ROWS, register_module_by_value
from ledgerline.sources.scratch import store, store_with_metrics

register_module_by_value(__name__)


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Normalise edges to ``(a, b)`` with ``a < b``, dropping self-loops and duplicates."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node.

    `edges` has string columns ``a`` and ``b``. Each component is identified by its smallest node.
    """
    mappings, edges = contract_graph(edges, GROUP_ROWS.of(edges.sparkSession))
    labels = store(
        edges.groupBy().applyInArrow(_label_nodes, "node string, component string")
    )
    if not mappings:
        return labels

    # Compose the mappings in reverse so that each of the large early ones is joined only once.
    roots = labels.toDF("old", "new")
    for mapping in reversed(mappings):
        roots = store(
            remap_values(mapping, ["new"], roots).union(
                roots.join(mapping, "old", "left_anti")
            )
        )
    self_mappings = (
        roots.selectExpr("new AS old", "new").distinct().join(roots, "old", "left_anti")
    )
    roots = store(roots.union(self_mappings))
    min_nodes = roots.groupBy("new").agg(F.min("old")).toDF("old", "new")
    return store(remap_values(roots, ["new"], min_nodes).toDF("node", "component"))


def contract_graph(
    edges: DataFrame, max_edges: int = 0
) -> tuple[list[DataFrame], DataFrame]:
    """Contract the graph until at most `max_edges` edges remain.

    Return the (``old``, ``new``) node mapping of each iteration and the remaining edges. Each hash
    seed is used for two iterations so that a star graph of any size collapses.
    """
    edges, metrics = store_with_metrics(to_undirected_edges(edges))
    mappings = []
    while metrics["count"] > max_edges:
        seed = F.lit(len(mappings) // 2)
        endpoints = [
            F.struct(F.xxhash64(seed, column), F.col(column).alias("to"))
            for column in "ab"
        ]
        grouped_edges = edges.groupBy(F.greatest(*endpoints)["to"].alias("old"))
        mappings.append(
            store(grouped_edges.agg(F.min(F.least(*endpoints))["to"].alias("new")))
        )
        edges, metrics = store_with_metrics(
            to_undirected_edges(remap_values(edges, ["a", "b"], mappings[-1]))
        )
    return mappings, edges


def remap_values(
    df: DataFrame, columns: Sequence[str], mapping: DataFrame
) -> DataFrame:
    """Apply an ``old`` to ``new`` `mapping` to `columns`, leaving unmapped values unchanged."""
    result = df
    for column in columns:
        lookup = mapping.select(F.col("old").alias(column), F.col("new").alias("_new"))
        other_columns = [name for name in df.columns if name != column]
        is_hot = hot_groups(df, [column])
        result = salted_join(
            result, lookup, [column], hot=is_hot, spread_by=other_columns, how="left"
        )
        result = result.withColumn(column, F.coalesce("_new", column)).select(
            df.columns
        )
    return result


def _label_nodes(edges: pa.Table) -> pa.Table:
    """Label components in memory using union-find with path compression. The smaller root is kept."""
    nodes = pc.unique(pa.chunked_array(edges["a"].chunks + edges["b"].chunks)).sort()
    a, b = (pc.index_in(edges[column], nodes).to_numpy() for column in "ab")
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes.take(root)})
