"""Select the top-scoring root-to-leaf paths of reply trees using only native Spark operations.

Ancestors are resolved by pointer jumping: each self-join doubles the distance covered, so a tree of
depth d takes log2(d) joins. These joins shuffle only ids and score sums; message text is joined to
the selected paths at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import balanced_join, materialized_stage
from ledgerline.operators.selection import top_per_key
from ledgerline.operators.sequences import OrderedGroups
from ledgerline.sources.scratch import store, store_with_metrics

# Up to this many paths per conversation, Spark applies the rank limit both before and after the
# shuffle, and no message appears in enough paths to become a hot key.
SMALL_BRANCH_LIMIT = 1000


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat rows (``conv_id``, ``turn``, ``role``, ``text``) to linear reply chains.

    Each message's parent is the previous message. All rows are kept. Null turns sort last, and rows
    with the same turn are ordered by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        F.nullif(row_number - 1, F.lit(0)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


@materialized_stage
def best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the top `branches` paths per conversation, or all paths if `branches` is None.

    `messages` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. The result has ``conv_id``, ``leaf_id``, ``rank``, ``score`` and
    ``turns`` (``role``, ``text``) in root-to-leaf order. A path's turns must fit in a single row.

    Paths are ranked by mean message score, with ties broken by longer path, then smaller leaf id.
    Null or NaN scores become 0, null roles and texts become empty strings, and rows with a null
    ``conv_id`` form one conversation. A message with a null or missing parent is a root. Messages
    with a null id, and those in or descended from a cycle, are excluded. Rows with the same id are
    deduplicated, keeping the highest score. A tree may have any number of paths: both the ranking
    and the joins on its root are distributed across tasks.
    """
    is_small_limit = branches is not None and branches <= SMALL_BRANCH_LIMIT
    nodes = store(_deduplicate_messages(messages))
    jump_tables = _build_jump_tables(nodes)
    parents = nodes.select(F.col("parent").alias("node")).distinct()
    leaves = jump_tables[-1].filter("above IS NULL").join(parents, "node", "left_anti")
    leaves = _rank_leaves(
        leaves.withColumn("score", F.col("total") / F.col("depth")),
        branches,
        is_small_limit,
    )

    branch = F.struct(
        "node.conv_id", F.col("node.id").alias("leaf_id"), "rank", "score"
    )
    path_nodes = _expand_ancestors(
        leaves.select(branch.alias("branch"), "node", "depth"),
        jump_tables[:-1],
        is_small_limit,
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "turn")))
    paths = _join_on_node(
        path_nodes, nodes.select("node", "turn"), "inner", is_small_limit
    ).groupBy("branch")
    return paths.agg(sorted_turns["turn"].alias("turns")).select("branch.*", "turns")


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    def build_node_key(column: str) -> Column:
        id_type = messages.schema["message_id"].dataType
        return F.struct("conv_id", F.col(column).cast(id_type).alias("id"))

    turn = F.struct(
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    score = F.nanvl(F.zeroifnull(F.col("score").cast("double")), F.lit(0.0))
    message = F.struct(
        score.alias("score"),
        turn.alias("turn"),
        build_node_key("parent_id").alias("parent"),
    )
    return (
        messages.filter("message_id IS NOT NULL")
        .select(build_node_key("message_id").alias("node"), message.alias("message"))
        .groupBy("node")
        .agg(F.max("message").alias("message"))
        .select("node", "message.*")
    )


def _build_jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build the jump tables, where table k maps each node to its ancestor 2**k levels up.

    ``above`` holds that ancestor, or null if the root is closer. ``depth`` and ``total`` are the
    message count and score sum from the node up to that point. Iteration stops when every node has
    reached its root or only cycles remain.
    """
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.col("node").alias("above")
    )
    table = balanced_join(nodes.drop("turn"), parent_lookup, ["parent"], "left").select(
        "node",
        "above",
        F.lit(1).cast("bigint").alias("depth"),
        F.col("score").alias("total"),
    )
    tables, prev_unresolved_count = [], None
    while True:
        table, metrics = store_with_metrics(table, climbing=F.count("above"))
        tables.append(table)
        if metrics["climbing"] in (0, prev_unresolved_count):
            return tables
        prev_unresolved_count = metrics["climbing"]
        next_hops = table.toDF("above", "next", "more_depth", "more_total")
        doubled = balanced_join(
            table.filter("above IS NOT NULL"), next_hops, ["above"]
        ).selectExpr("node", "next", "depth + more_depth", "total + more_total")
        table = table.filter("above IS NULL").union(doubled)


def _rank_leaves(
    leaves: DataFrame, branches: int | None, is_small_limit: bool
) -> DataFrame:
    """Return the top `branches` leaves per conversation with a ``rank`` column."""
    ranking_cols = {
        "tree": F.struct("node.conv_id"),
        "loss": -F.col("score"),
        "brevity": -F.col("depth"),
    }
    leaves = leaves.withColumns(ranking_cols)
    order_by = ["loss", "brevity", "node"]
    if is_small_limit:
        top_leaves = top_per_key(leaves, ["tree"], order_by, branches, "rank")
        return top_leaves.withColumn("rank", F.col("rank").cast("bigint"))
    trees = OrderedGroups(store(leaves), ["tree"], order_by)
    ranked = trees.numbered(trees.rows, "rank")
    return ranked if branches is None else ranked.filter(F.col("rank") <= branches)


def _join_on_node(
    path_nodes: DataFrame, table: DataFrame, how: str, is_small_limit: bool
) -> DataFrame:
    """Join on ``node``. With many paths, nodes near a root can be hot keys and need salting."""
    if is_small_limit:
        return path_nodes.join(table, "node", how)
    return balanced_join(store(path_nodes), table, ["node"], how)


def _expand_ancestors(
    path_nodes: DataFrame, jump_tables: list[DataFrame], is_small_limit: bool
) -> DataFrame:
    """Add a row for every ancestor of the given nodes, applying the longest jumps first."""
    for level in reversed(range(len(jump_tables))):
        ancestors = (
            jump_tables[level].filter("above IS NOT NULL").select("node", "above")
        )
        current = F.struct("node", "depth")
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("depth") - 2**level).alias("depth")
        )
        path_nodes = _join_on_node(path_nodes, ancestors, "left", is_small_limit)
        path_nodes = path_nodes.select(
            "branch", F.inline(F.array(current, ancestor))
        ).filter("node IS NOT NULL")
    return path_nodes
