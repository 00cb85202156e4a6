"""Versioned JSON manifests that track which Parquet files make up a warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NoReturn

from ledgerline.sources.files import Folder


@dataclass
class Manifest:
    """One warehouse version. `pieces` lists the data folders or files under each table's root."""

    version: int = 0
    pieces: dict[str, list[str]] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    added_columns: dict[str, dict[str, str]] = field(default_factory=dict)
    namespaces: dict[str, list[str]] = field(default_factory=dict)
    stream_epochs: dict[str, int] = field(default_factory=dict)
    inputs: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ManifestSnapshot:
    """A read-only substitute for `ManifestStore`, used for time travel to an earlier version."""

    state: Manifest
    in_transaction = False

    def current(self) -> Manifest:
        """Return the snapshot's manifest, regardless of later commits."""
        return self.state

    def transaction(self) -> NoReturn:
        """Raise `PermissionError`, because committed versions are immutable."""
        raise PermissionError(f"version {self.state.version} can only be read")


class ManifestStore:
    """Manages a folder of manifests. `after_transaction` runs after each successful transaction."""

    def __init__(self, folder: Folder, after_transaction: Callable[[], None]) -> None:
        self._folder = folder
        self._after_transaction = after_transaction
        self._state = self._newest()
        self.in_transaction = False

    def current(self) -> Manifest:
        """Return the latest manifest from any writer, or the uncommitted one in a transaction."""
        if not self.in_transaction and self._folder.holds(
            _file_name(self._state.version + 1)
        ):
            self._state = self._newest()
        return self._state

    def past(self, version: int) -> ManifestSnapshot:
        """Return a snapshot of a committed version. Version 0 is the empty warehouse."""
        if version and not self._folder.holds(_file_name(version)):
            raise ValueError(f"{self._folder.uri} has no version {version}")
        return ManifestSnapshot(
            self._read(_file_name(version)) if version else Manifest()
        )

    @contextmanager
    def transaction(self) -> Iterator[Manifest]:
        """Commit any changes as the next manifest. Nested blocks join the outer transaction."""
        if self.in_transaction:
            yield self._state
            return
        previous_state = asdict(self.current())
        self.in_transaction = True
        try:
            yield self._state
            if asdict(self._state) != previous_state:
                self._state.version += 1
                manifest_json = json.dumps(asdict(self._state), indent=1)
                self._folder.create_text(_file_name(self._state.version), manifest_json)
        except BaseException:
            self._state = Manifest(**previous_state)
            raise
        finally:
            self.in_transaction = False
        self._after_transaction()

    def _newest(self) -> Manifest:
        manifest_files = [
            name for name in self._folder.names() if name.endswith(".json")
        ]
        return self._read(manifest_files[-1]) if manifest_files else Manifest()

    def _read(self, name: str) -> Manifest:
        manifest_data = json.loads(self._folder.read_text(name))
        if "pieces" not in manifest_data:
            raise ValueError(
                f"{self._folder.uri} lists hash buckets; load the warehouse anew"
            )
        return Manifest(**manifest_data)


def _file_name(version: int) -> str:
    return f"{version:010d}.json"
