"""Read input tables from a folder with one ``<table>.parquet`` file or subfolder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.tables import Table


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")
