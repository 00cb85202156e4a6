"""Load settings, aliases and the taxonomy from manually maintained YAML files."""

from __future__ import annotations

import yaml
from pyspark.sql import DataFrame, SparkSession

from ledgerline import tables
from ledgerline.settings import Settings
from ledgerline.sources.files import Folder
from ledgerline.sources.inputs import read_input


class ConfigFolder:
    """A folder of master data in which every file is optional.

    ``settings.yaml`` overrides fields of `Settings`. Tables are read from ``<table>.parquet`` if
    present. Otherwise, aliases come from ``company_aliases.yaml`` and ``lossy_aliases.yaml``
    (``alias: company``), and the taxonomy from ``category_map.yaml`` (``CODE: [label, ...]``).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.names():
            raise FileNotFoundError(f"no master data in {self._folder.uri}")

    def settings(self) -> Settings:
        """Load the settings. Unknown fields raise an error rather than being ignored."""
        return Settings(**self._yaml("settings"))

    def company_metadata(self) -> DataFrame:
        """Load the base company list that delivered files extend."""
        return self._table(tables.COMPANY_METADATA, [])

    def aliases(self) -> DataFrame:
        """Load the company aliases."""
        lossy_aliases = self._yaml("lossy_aliases", yaml.BaseLoader)
        alias_map = (
            self._yaml(tables.COMPANY_ALIASES.name, yaml.BaseLoader) | lossy_aliases
        )
        return self._table(
            tables.COMPANY_ALIASES,
            [
                (alias, company, alias in lossy_aliases)
                for alias, company in alias_map.items()
            ],
        )

    def category_map(self) -> DataFrame:
        """Load the category taxonomy."""
        entries = enumerate(
            self._yaml(tables.CATEGORY_MAP.name, yaml.BaseLoader).items()
        )
        return self._table(
            tables.CATEGORY_MAP,
            [(code, index, labels or []) for index, (code, labels) in entries],
        )

    def _table(self, table: tables.Table, fallback_rows: list[tuple]) -> DataFrame:
        if self._folder.holds(f"{table.name}.parquet"):
            return read_input(self._spark, self._folder.uri, table)
        return self._spark.createDataFrame(fallback_rows, table.schema)

    def _yaml(self, name: str, loader: type = yaml.SafeLoader) -> dict:
        """Parse a YAML file, returning an empty dict if it is missing or empty.

        `yaml.BaseLoader` keeps scalars as strings, so a company named ``No`` is not read as False.
        """
        if not self._folder.holds(f"{name}.yaml"):
            return {}
        return yaml.load(self._folder.read_text(f"{name}.yaml"), loader) or {}
