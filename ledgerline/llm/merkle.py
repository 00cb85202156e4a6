"""Merkle manifest for a table: a root hash over all rows and an inclusion proof for each row.

Each group's rows form the leaves of a binary tree, and the group roots (subroots) form the leaves
of a top-level tree. A parent node is the SHA-256 of its one or two hex-encoded children.

Trees are stored as postorder append logs. Each aligned block of leaves is built into a log segment
by appending nodes as they are completed, and the block roots become the inputs of the next tier.
No pointers are stored: a node's position is derived from the sizes of the preceding subtrees, and
proofs look up siblings by position. The part of a proof above a block is read once per block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import limit_arrow_batch_size
from ledgerline.operators.selection import union_all
from ledgerline.operators.sizing import estimate_task_count
from ledgerline.sources.files import Folder
from ledgerline.sources.scratch import store, store_with_metrics

# One step per level, hashed as left + node + right. A missing sibling is an empty string.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"
# Number of low bits of monotonically_increasing_id() that hold the row number within a partition.
ROW_BITS = 33
# Written last when saving a manifest, so it also serves as the completion marker.
HEADER_FILE = "manifest.json"


def leaf_digest(*fields: Column | str) -> Column:
    """Hash a row, encoding each field as ``<UTF-8 length>:<text>``, or ``-`` if it is null."""

    def encode_field(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        byte_length = F.octet_length(text).cast("string")
        return F.coalesce(F.concat(byte_length, F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root from `leaf` and `proof`. Only the original leaf yields the manifest root."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def postorder_position(level: Column, index: Column, leaves: Column) -> Column:
    """Return the log position of node `index` at `level`, given the tree's number of `leaves`.

    The m leaves preceding the node's last leaf form one perfect subtree per set bit of m, totaling
    ``2 * m - bit_count(m)`` nodes. The last leaf and its ancestors come next, one per level.
    """
    preceding_leaves = F.least(_shift_left(index + 1, level), leaves) - 1
    return 2 * preceding_leaves - F.bit_count(preceding_leaves) + level


@dataclass(frozen=True)
class _ManifestColumns:
    """A manifest's hashed columns, leaf sort key and grouping column."""

    fields: list[str]
    key: str
    group: str

    def leaves(self, rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        tree = F.struct(F.col(self.group).alias("group"))
        item = F.struct(self.key, *carry)
        leaves = rows.select(tree, self.key, leaf_digest(*self.fields), item)
        return leaves.toDF("tree", "key", "leaf", "item")


@dataclass(frozen=True)
class _Forest:
    """Materialized Merkle trees. `entries` holds ``tree``, ``index``, ``leaf`` and ``item`` per leaf.

    Each tier row is one log segment, whose ``nodes`` cover a ``block`` of ``inputs`` and the
    ``height`` levels above them. ``is_top`` flags the segment containing the tree's root.
    """

    entries: DataFrame
    tiers: list[DataFrame]
    block_levels: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, tiers: int, block_levels: int
    ) -> _Forest:
        tier_dfs = [
            spark.read.parquet(f"{path}/tier-{tier_index}")
            for tier_index in range(tiers)
        ]
        return cls(spark.read.parquet(f"{path}/entries"), tier_dfs, block_levels)

    def save(self, path: str) -> dict[str, int]:
        """Write the tables as Parquet and return the metadata that `load` requires."""
        self.entries.write.parquet(f"{path}/entries")
        for tier_index, tier in enumerate(self.tiers):
            tier.write.parquet(f"{path}/tier-{tier_index}")
        return {"tiers": len(self.tiers), "block_levels": self.block_levels}

    def roots(self) -> DataFrame:
        root_segments = union_all(self.tiers).filter("is_top")
        return root_segments.select("tree", F.element_at("nodes", -1).alias("root"))

    def log(self) -> DataFrame:
        return union_all(
            self._flat(tier_index) for tier_index in range(len(self.tiers))
        )

    def proofs(self, root_proofs: DataFrame, condition: Column) -> DataFrame:
        """Return the entries matching `condition`, with their ``proof`` and ``crown``.

        For each ``tree``, `root_proofs` holds its root's ``proof`` and a pass-through ``crown``.
        """
        block = F.shiftright("index", self.block_levels).alias("block")
        requested = self.entries.filter(condition).groupBy("tree", block)
        requested = requested.agg(
            F.collect_list(F.struct("index", "leaf", "item")).alias("asked")
        )
        start = F.shiftleft("block", self.block_levels)
        all_inputs = F.transform(
            F.sequence(start, start + F.col("inputs") - 1),
            lambda i: F.struct(i.alias("index")),
        )

        upper_proofs = None
        for tier_index, tier in reversed(list(enumerate(self.tiers))):
            segments = tier.filter("is_top").join(root_proofs, "tree")
            if upper_proofs is not None:
                block_proofs = upper_proofs.withColumnRenamed("index", "block")
                segments = segments.unionByName(
                    tier.join(block_proofs, ["tree", "block"])
                )
            if tier_index:
                upper_proofs = store(
                    self._extracted(segments.withColumn("asked", all_inputs))
                )
        segments = segments.repartition(
            estimate_task_count(self.entries), "tree", "block"
        )
        return self._extracted(
            segments.join(requested.hint("merge"), ["tree", "block"])
        )

    def _extracted(self, segments: DataFrame) -> DataFrame:
        """Explode ``asked`` to one row per input, prepending its in-segment steps to the proof."""

        def build_step(local_index: Column, level: Column) -> Column:
            sibling = F.call_function("shiftright", local_index, level).bitwiseXOR(1)
            position = postorder_position(level, sibling, F.col("inputs")).cast("int")
            exists = _shift_left(sibling, level) < F.col("inputs")
            left, right = (
                F.when(
                    exists & (sibling % 2 == side), F.get("nodes", position)
                ).otherwise("")
                for side in (0, 1)
            )
            return F.struct(left.alias("left"), right.alias("right"))

        def with_steps(entry: Column) -> Column:
            local_index = entry["index"] % 2**self.block_levels
            levels = F.slice(F.sequence(F.lit(0), "height"), 1, F.col("height"))
            return entry.withField(
                "steps",
                F.transform(levels, lambda level: build_step(local_index, level)),
            )

        rows = segments.select(
            "tree", "crown", "proof", F.inline(F.transform("asked", with_steps))
        )
        return rows.withColumn("proof", F.concat("steps", "proof")).drop("steps")

    def _flat(self, tier_index: int) -> DataFrame:
        """Flatten a tier to one row per node, skipping inputs already emitted by the tier below."""
        local_level = F.col("step")
        local_index = F.col("own")
        inputs = F.col("inputs")
        max_index = F.call_function("shiftright", inputs - 1, local_level)
        digests = F.transform(
            F.sequence(F.lit(0).cast("bigint"), max_index),
            lambda index: F.get(
                "nodes", postorder_position(local_level, index, inputs).cast("int")
            ),
        )
        level = local_level + tier_index * self.block_levels
        index = (
            _shift_left(F.col("block"), self.block_levels - local_level) + local_index
        )
        return (
            self.tiers[tier_index]
            .withColumn(
                "step", F.explode(F.sequence(F.lit(min(tier_index, 1)), "height"))
            )
            .select(
                "tree",
                "leaves",
                "block",
                "step",
                F.posexplode(digests).alias("own", "digest"),
            )
            .select(
                "tree",
                postorder_position(level, index, F.col("leaves")),
                level,
                "digest",
            )
            .toDF("tree", "position", "level", "digest")
        )


@dataclass(frozen=True)
class Manifest:
    """Materialized per-group Merkle trees and the top-level tree over their subroots."""

    _groups: _Forest
    _top: _Forest
    _columns: _ManifestColumns

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a saved manifest. Proofs and audits do not require the source table."""
        folder = Folder(spark, path)
        if not folder.holds(HEADER_FILE):
            raise FileNotFoundError(f"{folder.uri} holds no complete manifest")
        header = json.loads(folder.read_text(HEADER_FILE))
        groups, top = (
            _Forest.load(spark, f"{folder.uri}/{name}", **header[name])
            for name in ("groups", "top")
        )
        return cls(groups, top, _ManifestColumns(**header["columns"]))

    def save(self, path: str) -> None:
        """Write the log and leaves as Parquet and the root as JSON to a new or empty directory."""
        folder = Folder(self._top.entries.sparkSession, path)
        if folder.names():
            raise FileExistsError(f"{folder.uri} is not empty")
        header = {
            "root": self.root(),
            "columns": asdict(self._columns),
            "groups": self._groups.save(f"{folder.uri}/groups"),
            "top": self._top.save(f"{folder.uri}/top"),
        }
        folder.create_text(HEADER_FILE, json.dumps(header, indent=1))

    def root(self) -> str | None:
        """Return the Merkle root of the whole table, or None if the table is empty."""
        return self._top.roots().agg(F.max("root")).first()[0]

    def log(self) -> DataFrame:
        """Return each node's ``group``, ``position``, ``level`` and ``digest``.

        Nodes of the top-level tree are flagged ``is_top`` and have a null group.
        """
        node_cols = ("position", "level", "digest")
        group_nodes = self._groups.log().select(
            F.lit(False).alias("is_top"), "tree.group", *node_cols
        )
        top_nodes = self._top.log().select(F.lit(True).alias("is_top"), *node_cols)
        return group_nodes.unionByName(top_nodes, allowMissingColumns=True)

    def proofs(self, condition: Column | None = None) -> DataFrame:
        """Return inclusion proofs for use with `compute_root_from_proof`.

        Each row has ``item``, ``leaf``, ``subroot``, ``root`` and ``proof``. ``item`` is a struct
        of the key and the pass-through columns, and `condition` is an optional filter on it.
        """
        empty_proof = F.array().cast(PROOF_SCHEMA).alias("proof")
        root_proof = self._top.roots().select(
            "tree", F.col("root").alias("crown"), empty_proof
        )
        subroot_proofs = self._top.proofs(root_proof, F.lit(True)).selectExpr(
            "item AS tree",
            "named_struct('subroot', leaf, 'root', crown) AS crown",
            "proof",
        )
        leaf_proofs = self._groups.proofs(
            store(subroot_proofs), F.lit(True) if condition is None else condition
        )
        return leaf_proofs.select("item", "leaf", "crown.*", "proof")

    def audit(self, rows: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Compare `rows` with the manifest and return a ``finding`` for each mismatched ``key``.

        ``missing`` counts the key's rows found only in the manifest, and ``unexpected`` counts
        those found only in `rows`. The finding is ``altered`` if both are nonzero, otherwise
        ``removed`` or ``added``. Duplicates are counted individually, null keys are grouped
        together, and a row that changed group is altered. An exact copy returns no rows.

        If `trusted_root` is given, first rebuild the trees from the stored leaves and raise
        `ValueError` if the root differs. This detects a manifest tampered with to match `rows`.
        """
        entries = self._groups.entries
        expected = entries.select(
            "tree", entries["item"][self._columns.key], "leaf", "item"
        )
        expected = expected.toDF("tree", "key", "leaf", "item")
        if trusted_root is not None:
            rebuilt_root = _build_manifest_from_leaves(
                expected, self._columns, self._groups.block_levels
            ).root()
            if rebuilt_root != trusted_root:
                raise ValueError(
                    f"the manifest's leaves lead to {rebuilt_root}, not to {trusted_root}"
                )

        sides = ((expected, 1), (self._columns.leaves(rows), -1))
        finding = "IF(missing = 0, 'added', IF(unexpected = 0, 'removed', 'altered')) AS finding"
        return (
            union_all(
                side.drop("item").withColumn("sign", F.lit(sign))
                for side, sign in sides
            )
            .groupBy("tree", "key", "leaf")
            .agg(F.sum("sign").alias("lacking"))
            .filter("lacking != 0")
            .groupBy("key")
            .agg(
                F.expr("sum(greatest(lacking, 0)) AS missing"),
                F.expr("sum(greatest(-lacking, 0)) AS unexpected"),
            )
            .selectExpr("key", finding, "missing", "unexpected")
        )


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str],
    key: str = "doc_id",
    group: str = "lang",
    carry: Sequence[str] = (),
    block_levels: int = 8,
) -> Manifest:
    """Build a Merkle manifest over the `fields` of every row, with one tree per `group` value.

    Leaves are sorted by `key` and groups by value, ascending with nulls first. Ties on the key are
    broken by leaf hash, and each duplicate row gets its own leaf. Null and empty fields hash
    differently, text is never truncated, and other columns are ignored unless listed in `carry`.
    An empty table has no root, nodes or proofs.

    Each block holds at most ``2 ** block_levels`` nodes per level, regardless of group size.
    `block_levels` does not affect digests or positions.
    """
    if block_levels < 1:
        raise ValueError("block_levels must be at least 1")
    columns = _ManifestColumns(list(fields), key, group)
    return _build_manifest_from_leaves(
        columns.leaves(rows, carry), columns, block_levels
    )


def _build_manifest_from_leaves(
    leaves: DataFrame, columns: _ManifestColumns, block_levels: int
) -> Manifest:
    groups = _build_forest(leaves, block_levels)
    top = _build_forest(
        groups.roots().select(F.lit(0), "tree", "root", "tree"), block_levels
    )
    return Manifest(groups, top, columns)


def _build_forest(leaves: DataFrame, block_levels: int) -> _Forest:
    """Build Merkle trees from four columns, in order: tree, sort key, leaf and item."""
    limit_arrow_batch_size(leaves.sparkSession)
    entries, metrics = store_with_metrics(
        _with_leaf_index(leaves.toDF("tree", "key", "leaf", "item")),
        most=F.max("leaves"),
    )
    segment_udf = F.arrow_udf(_build_log_segments, "array<string>")
    tree_height = F.length(F.ltrim(F.bin(F.col("leaves") - 1), F.lit("0")))
    ordered_digests = F.sort_array(F.collect_list(F.struct("index", "leaf")))["leaf"]

    tiers, inputs = [], entries
    for base_level in range(
        0, max((metrics["most"] - 1).bit_length(), 1), block_levels
    ):
        height = F.least(tree_height - base_level, F.lit(block_levels))
        blocks = (
            inputs.withColumn("block", F.shiftright("index", block_levels))
            .repartition(estimate_task_count(inputs), "tree", "block")
            .groupBy("tree", "block", "leaves")
            .agg(ordered_digests.alias("digests"), F.count("*").alias("inputs"))
            .withColumns(
                {"height": height, "is_top": tree_height <= base_level + block_levels}
            )
        )
        tiers.append(
            store(
                blocks.withColumn("nodes", segment_udf("digests", "height")).drop(
                    "digests"
                )
            )
        )
        inputs = tiers[-1].filter("NOT is_top")
        inputs = inputs.selectExpr(
            "tree", "leaves", "block AS index", "element_at(nodes, -1) leaf"
        )
    return _Forest(entries, tiers, block_levels)


def _with_leaf_index(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``index`` within its tree and the tree's leaf count as ``leaves``.

    Leaves are range-partitioned and sorted, so only a tree's per-partition counts go to one task.
    """
    sort_cols = ["tree", "key", "leaf", "place"]
    leaves = store(leaves.withColumn("place", F.monotonically_increasing_id()))
    sorted_leaves = leaves.repartitionByRange(
        estimate_task_count(leaves), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    numbered_leaves = store(
        sorted_leaves.withColumn("place", F.monotonically_increasing_id())
    )
    numbered_leaves = numbered_leaves.withColumn(
        "slice", F.shiftright("place", ROW_BITS)
    )

    tree_window = Window.partitionBy("tree")
    size = F.col("size")
    preceding_leaves = F.sum(size).over(tree_window.orderBy("slice")) - size
    partition_offsets = (
        numbered_leaves.groupBy("tree", "slice")
        .agg(F.count("*").alias("size"), F.min("place").alias("first"))
        .select(
            "tree",
            "slice",
            preceding_leaves - F.col("first"),
            F.sum(size).over(tree_window),
        )
        .toDF("tree", "slice", "shift", "leaves")
    )
    return numbered_leaves.join(store(partition_offsets), ["tree", "slice"]).selectExpr(
        "tree", "leaves", "place + shift AS index", "leaf", "item"
    )


def _build_log_segments(blocks: pa.Array, heights: pa.Array) -> pa.Array:
    logs = map(_iter_postorder, blocks.to_pylist(), heights.to_pylist())
    return pa.array(map(list, logs), pa.list_(pa.string()))


def _iter_postorder(inputs: list[str], height: int) -> Iterator[str]:
    """Yield each input, then the ancestors it completes. The last input completes all the rest."""
    stack = []
    for index, node in enumerate(inputs):
        yield node
        for level in range(height):
            is_right = index >> level & 1
            if not is_right and index < len(inputs) - 1:
                stack.append(node)
                break
            node = sha256(
                ((stack.pop() if is_right else "") + node).encode()
            ).hexdigest()
            yield node


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("bigint"), num_bits)
