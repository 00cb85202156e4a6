"""A directory of Parquet tables with atomic, manifest-based commits.

Plain Parquet cannot be overwritten while it is being read, so every write creates new files and a
small versioned manifest lists the paths that make up each table. Reads scan those paths directly. A
job that fails before writing its manifest leaves the tables unchanged. Assumes a single writer.

Updates use file-level copy-on-write. New keys are simply appended. Files containing an updated key
are identified through ``_metadata.file_path``, and only those files are rewritten.
"""

from __future__ import annotations

import copy
import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.key_sets import KeySet, bloom_filter_options
from ledgerline.runtime import FILE_ROWS
from ledgerline.sources.files import Folder
from ledgerline.sources.manifest import ManifestStore
from ledgerline.tables import Table

log = logging.getLogger(__name__)

# Each write gets its own directory. The write ID starts with the number of columns added so far.
WRITE_PREFIX = "write_id="
# Snappy cannot compress hashed keys, and larger files make every rewrite more expensive.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class StagedWrite:
    """Uncommitted rows written to a table's directory, available for validation before commit.

    `matches` is the result of `Warehouse.locate` for their keys, if already computed.
    """

    pieces: list[str]
    count: int
    rows: DataFrame
    matches: Mapping[str, int] | None = None


@dataclass
class TableChange:
    """The paths added to and removed from a table, and the net change in row count."""

    added: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)
    growth: int = 0


class Warehouse:
    """The tables stored under `path`. A table that was never written reads as empty.

    Views are session-scoped, so warehouses sharing a session need different `view_prefix` values.
    """

    def __init__(
        self, spark: SparkSession, path: str, view_prefix: str = "vw_"
    ) -> None:
        self.spark = spark
        self._view_prefix = view_prefix
        self._views: dict[str, tuple[Table, Callable[[DataFrame], DataFrame]]] = {}
        self._viewed_pieces: dict[str, list[str]] = {}
        self._changed: dict[str, Table] = {}
        self._shelf = ""
        self._root = Folder(spark, path)
        self._manifests = ManifestStore(
            Folder(spark, f"{self._root.uri}/manifests"), self._follow
        )

    @property
    def path(self) -> str:
        """The fully qualified URI of the warehouse root."""
        return self._root.uri

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifests.current().version

    def as_of(self, version: int) -> Warehouse:
        """Return a snapshot at `version`, readable as long as its `unused_files` are retained."""
        snapshot = Warehouse(self.spark, self.path, f"{self._view_prefix}v{version}_")
        snapshot._manifests, snapshot._shelf = (
            self._manifests.past(version),
            self._shelf,
        )
        return snapshot

    def transaction(self) -> AbstractContextManager:
        """Commit all writes in the block atomically, or roll them back if it raises.

        Reads on this instance see the uncommitted writes. Nested blocks join the outer transaction.
        """
        return self._manifests.transaction()

    def aside(self, name: str) -> Warehouse:
        """Return a staging area whose tables are hidden from readers, e.g. during a rebuild.

        It shares this warehouse's files and transactions, so `take_over` copies no data.
        """
        staging = copy.copy(self)
        staging._shelf = f"{name}:"
        return staging

    def declared(self, table: Table) -> Table:
        """Return the table definition, including columns added in this warehouse."""
        return table.widened(self.added_columns(table))

    def added_columns(self, table: Table) -> dict[str, str]:
        """Return a name-to-type mapping of the columns added by `add_columns`."""
        return dict(self._manifests.current().added_columns.get(table.name, {}))

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return self._shelf + table.name in self._manifests.current().pieces

    def row_count(self, table: Table) -> int:
        """Return the row count recorded at write time, without running a Spark job."""
        return self._manifests.current().row_counts.get(self._shelf + table.name, 0)

    def version_of(self, tables: Iterable[Table]) -> str:
        """Return a hash that changes whenever any of the tables changes. Reads only metadata."""
        metadata = [
            (self._pieces(table), self.added_columns(table)) for table in tables
        ]
        return hashlib.sha256(json.dumps(metadata).encode()).hexdigest()

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot, including audit columns. Later writes do not affect it."""
        return self.read_files(table, self._pieces(table))

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read a partitioned table, pruned to the partition values in the materialized `df`."""
        if not self.row_count(table):
            return self.read(table)
        partitions = table.supplied(df).select(table.partition_by).distinct().collect()
        return self.read(table).filter(
            F.col(table.partition_by).isin([p for (p,) in partitions])
        )

    def read_files(self, table: Table, files: Iterable[str]) -> DataFrame:
        """Read a subset of the table's files, given relative paths as returned by `locate`."""
        return self.declared(table).storable(self._scan(table, list(files)))

    def read_keys(self, table: Table, keys: KeySet) -> DataFrame:
        """Read the rows matching `keys`. Only key columns are scanned in files with no match."""
        return keys.within(self.read_files(table, self.locate(table, keys)))

    def read_beyond(self, table: Table, other: Warehouse) -> DataFrame:
        """Read the table's files that are absent from `other`, a staging area or a snapshot."""
        ours = set(self._pieces(table))
        theirs = set(other._pieces(table))
        files = {*self._files_in(table, ours - theirs)} - {
            *self._files_in(table, theirs - ours)
        }
        return self.read_files(table, sorted(files))

    def locate(
        self, table: Table, keys: KeySet, candidates: Iterable[str] | None = None
    ) -> dict[str, int]:
        """Map each file containing `keys` to its matching row count. Reads only key columns."""
        paths = self._pieces(table) if candidates is None else list(candidates)
        if not paths:
            return {}
        keys_df = self._scan(table, paths).select(*keys.key, "_file")
        counts = keys.within(keys_df).groupBy("_file").count().collect()
        return {
            unquote(uri[uri.rindex(f"/{WRITE_PREFIX}") + 1 :]): count
            for uri, count in counts
        }

    def draft(self, table: Table, data: DataFrame | StagedWrite) -> StagedWrite:
        """Stage `data`, cast to the table's declared types, without committing it."""
        if isinstance(data, StagedWrite):
            return data
        write_dir = self._new_write(table)
        observation = Observation()
        data = (
            self.declared(table)
            .storable(data)
            .observe(observation, F.count("*").alias("rows"))
        )
        part_cols = [table.partition_by] if table.partition_by else []
        self._writer(table, data).parquet(
            f"{self._home(table)}/{write_dir}", partitionBy=part_cols
        )
        count = observation.get.get("rows", 0)
        paths = (
            self._entries_of(table, write_dir)
            if part_cols
            else [write_dir] * (count > 0)
        )
        return StagedWrite(paths, count, self.read_files(table, paths))

    def draft_groups(
        self, table: Table, df: DataFrame, by: Sequence[str]
    ) -> Callable[..., str]:
        """Stage one directory per group of the integer columns `by`, for an unpartitioned table.

        Returns a function that maps a group's values to the path to add in a `TableChange`.
        """
        write_dir = self._new_write(table)
        grouped_df = self.declared(table).storable(df, *by).hint("rebalance", *by)
        self._writer(table, grouped_df).parquet(
            f"{self._home(table)}/{write_dir}", partitionBy=list(by)
        )
        return "/".join([write_dir, *[f"{name}={{}}" for name in by]]).format

    def apply(self, table: Table, change: TableChange) -> None:
        """Commit a change. A partially removed directory is expanded into its remaining files."""
        with self.transaction() as manifest:
            expanded = {file.rpartition("/")[0] for file in change.removed} & {
                *self._pieces(table)
            }
            paths = {
                *self._pieces(table),
                *self._files_in(table, expanded),
                *change.added,
            }
            row_count = self.row_count(table) + change.growth
            name = self._shelf + table.name
            manifest.pieces[name] = sorted(paths - expanded - {*change.removed})
            manifest.row_counts[name] = row_count
            self._changed[name] = table

    def replace(self, table: Table, data: DataFrame | StagedWrite) -> DataFrame:
        """Overwrite the table with `data` and return the written rows."""
        staged = self.draft(table, data)
        self._become(table, staged.pieces, staged.count)
        return staged.rows

    def take_over(self, table: Table, other: Warehouse) -> None:
        """Replace the table with its version in another staging area (`aside`) of this warehouse."""
        self._become(table, other._pieces(table), other.row_count(table))

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._become(table, [], 0)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        staged = self.draft(table, df)
        self.apply(table, TableChange(staged.pieces, [], staged.count))
        return staged.rows

    def replace_partitions(
        self, table: Table, data: DataFrame | StagedWrite
    ) -> DataFrame:
        """Overwrite only the partitions present in `data` and return the written rows."""
        staged = self.draft(table, data)
        replaced_paths = self._beside(table, staged)
        removed_count = (
            self.read_files(table, replaced_paths).count() if replaced_paths else 0
        )
        self.apply(
            table,
            TableChange(staged.pieces, replaced_paths, staged.count - removed_count),
        )
        return staged.rows

    def upsert(self, table: Table, data: DataFrame | StagedWrite) -> DataFrame:
        """Upsert whole rows, which must be unique by key, and return the written rows."""
        staged = self.draft(table, data)
        candidates = (
            self._beside(table, staged) if staged.matches is None else staged.matches
        )
        if not candidates:
            return self.append(table, staged)
        keys = KeySet(staged.rows, table.key)
        return self._rewrite(
            table, keys, staged.matches or self.locate(table, keys, candidates), staged
        )

    def exchange(self, table: Table, keys: KeySet, df: DataFrame) -> DataFrame:
        """Delete all rows matching `keys`, insert `df`, and return the inserted rows."""
        return self._rewrite(
            table, keys, self.locate(table, keys), self.draft(table, df)
        )

    def add_columns(self, table: Table, column_types: Mapping[str, str]) -> None:
        """Add columns without rewriting data. They read as null in existing files."""
        with self.transaction() as manifest:
            manifest.added_columns.setdefault(table.name, {}).update(column_types)
            self._changed[table.name] = table

    def claim_epoch(self, stream_id: str, epoch_id: int) -> bool:
        """Record a micro-batch in the open transaction. Return False if already applied."""
        epochs = self._manifests.current().stream_epochs
        if epochs.get(stream_id, -1) >= epoch_id:
            return False
        epochs[stream_id] = epoch_id
        return True

    def claim_input(self, name: str, version: str) -> bool:
        """Record an input's version in the open transaction. Return False if it is unchanged."""
        is_new = self.input_version(name) != version
        self._manifests.current().inputs[name] = version
        return is_new

    def input_version(self, name: str) -> str:
        """Return the last recorded version of an input, or an empty string if there is none."""
        return self._manifests.current().inputs.get(name, "")

    def define_view(
        self, name: str, table: Table, build: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Register ``build(table)`` as the temporary view ``<view_prefix><name>``.

        The view reflects every change committed through this instance.
        """
        self._views[name] = table, build
        self._viewed_pieces.pop(name, None)
        self._repoint_views()

    def view(self, name: str) -> DataFrame:
        """Return a registered view, refreshed to the latest commit from any writer."""
        self._repoint_views()
        return self.spark.table(self._view_prefix + name)

    def name_tables(self, namespace: str, tables: Iterable[Table]) -> None:
        """Register unpartitioned tables as persistent views in a session catalog namespace.

        The registration is stored in the manifest so that later writers keep the views up to date.
        """
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(f"{namespace!r} is no plain name for a namespace")
        location = json.dumps(f"{self.path}/namespaces/{namespace}", ensure_ascii=False)
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {location}"
        )
        with self.transaction() as manifest:
            for table in tables:
                registered = manifest.namespaces.get(table.name, [])
                manifest.namespaces[table.name] = sorted({*registered, namespace})
                self._changed[table.name] = table

    def unused_files(self, table: Table) -> list[str]:
        """List the table's superseded and orphaned files, for a retention job to delete."""
        entries = self._manifests.current().pieces.items()
        live_paths = [
            p
            for name, paths in entries
            if name.rpartition(":")[2] == table.name
            for p in paths
        ]
        all_files = self._files_in(table, Folder(self.spark, self._home(table)).names())
        unused = {*all_files} - {*self._files_in(table, live_paths)}
        return [f"{self._home(table)}/{file}" for file in sorted(unused)]

    def _home(self, table: Table) -> str:
        return f"{self.path}/{table.name}"

    def _pieces(self, table: Table) -> list[str]:
        return self._manifests.current().pieces.get(self._shelf + table.name, [])

    def _new_write(self, table: Table) -> str:
        return f"{WRITE_PREFIX}{len(self.added_columns(table))}w{uuid.uuid4().hex}"

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = df.write.option("compression", COMPRESSION)
        if not table.key:
            return writer
        options = bloom_filter_options(table.key[0]) if table.bloom_filtered else {}
        return writer.options(maxRecordsPerFile=FILE_ROWS.of(self.spark), **options)

    def _entries_of(self, table: Table, directory: str) -> list[str]:
        names = Folder(self.spark, f"{self._home(table)}/{directory}").names()
        return [
            f"{directory}/{name}" for name in names if not name.startswith(("_", "."))
        ]

    def _files_in(self, table: Table, paths: Iterable[str]) -> list[str]:
        """Recursively expand `paths` into files. Only directory names contain ``=``."""
        files = []
        for path in paths:
            if "=" in path.rpartition("/")[2]:
                files += self._files_in(table, self._entries_of(table, path))
            else:
                files.append(path)
        return files

    def _beside(self, table: Table, staged: StagedWrite) -> list[str]:
        """Return the table's existing paths in the partitions affected by the staged write."""

        def get_partition(path: str) -> str:
            return path.split("/")[1] if table.partition_by else ""

        affected_partitions = set(map(get_partition, staged.pieces))
        return [
            path
            for path in self._pieces(table)
            if get_partition(path) in affected_partitions
        ]

    def _become(self, table: Table, paths: list[str], row_count: int) -> None:
        removed_paths = sorted({*self._pieces(table)} - {*paths})
        with self.transaction():
            self.apply(table, TableChange(removed=removed_paths))
            self.apply(
                table, TableChange(paths, growth=row_count - self.row_count(table))
            )

    def _rewrite(
        self,
        table: Table,
        keys: KeySet,
        matches: Mapping[str, int],
        staged: StagedWrite,
    ) -> DataFrame:
        change = TableChange(
            [*staged.pieces], [*matches], staged.count - sum(matches.values())
        )
        if matches:
            unmatched = self.draft(table, keys.outside(self.read_files(table, matches)))
            change.added += unmatched.pieces
            log_args = table.name, staged.count, unmatched.count, len(matches)
            log.info(
                "%s: wrote %d rows, and copied %d others from %d file(s)", *log_args
            )
        self.apply(table, change)
        return staged.rows

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        table, base_path = self.declared(table), self._home(table)
        if not paths:
            return table.empty(self.spark)
        reader = self.spark.read.schema(table.stored_schema)
        if table.partition_by:
            reader = reader.option("basePath", base_path)
        df = reader.parquet(*[f"{base_path}/{path}" for path in paths])
        df = df.selectExpr("*", "_metadata.file_path AS _file")
        # Spark reads an empty partition value back as null.
        return df.fillna("", table.partition_by) if table.partition_by else df

    def _follow(self) -> None:
        self._repoint_views()
        while self._changed:
            name, table = self._changed.popitem()
            for namespace in self._manifests.current().namespaces.get(name, []):
                if self.spark.catalog.databaseExists(f"`{namespace}`"):
                    view = f"`{namespace}`.{table.name}"
                    self.spark.sql(
                        f"CREATE OR REPLACE VIEW {view} AS {self._as_sql(table)}"
                    )

    def _repoint_views(self) -> None:
        if self._manifests.in_transaction:
            return
        for name, (table, build) in self._views.items():
            if self._viewed_pieces.get(name) != self._pieces(table):
                build(self.read(table)).createOrReplaceTempView(
                    self._view_prefix + name
                )
                self._viewed_pieces[name] = self._pieces(table)

    def _as_sql(self, table: Table) -> str:
        """Build session-independent SQL for the current files' public columns and ``updated_at``."""
        types = self.declared(table).types
        added_cols = list(self.added_columns(table))
        columns = [*table.columns, *added_cols, *{"updated_at"} & {*types}]

        def build_select(missing: Sequence[str]) -> str:
            exprs = [
                f"NULL::{types[name]}" if name in missing else f"`{name}`"
                for name in columns
            ]
            return "SELECT " + ", ".join(
                f"{expr} AS `{name}`" for expr, name in zip(exprs, columns)
            )

        def parse_added_column_count(path: str) -> int:
            return int(path.removeprefix(WRITE_PREFIX).partition("w")[0])

        scans = [
            f"{build_select(added_cols[count:])} FROM parquet.`{self._home(table)}/{{{','.join(paths)}}}`"
            for count, paths in groupby(self._pieces(table), parse_added_column_count)
        ]
        return " UNION ALL ".join(scans) or f"{build_select(columns)} LIMIT 0"
