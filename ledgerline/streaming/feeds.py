"""Read Parquet directories as streaming sources and replay stored tables through them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.sources.files import Folder
from ledgerline.sources.scratch import scratch_path

REPLAY_INCREMENTS = 3


def read_feed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Stream the Parquet files that appear anywhere under `path`.

    To deliver a batch atomically, write it to a staging directory and move that under `path`.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def assign_replay_increment(*columns: str) -> Column:
    """Assign a replay increment by hashing `columns`, so rows with equal values arrive together."""
    return F.pmod(F.xxhash64(*columns), F.lit(REPLAY_INCREMENTS))


class Replay:
    """A table's rows, staged in increments that can be released to a stream one at a time."""

    def __init__(self, rows: DataFrame, increment: Column) -> None:
        spark = rows.sparkSession
        self._home = Folder(spark, scratch_path(spark, "replay"))
        writer = rows.withColumn("increment", increment).write.partitionBy("increment")
        writer.parquet(f"{self._home.uri}/waiting")
        feed_dir = Folder(spark, f"{self._home.uri}/feed")
        feed_dir.create()
        self.stream = read_feed(spark, feed_dir.uri, rows.schema)

    def release(self, increment_id: int) -> None:
        """Move the staged increment, if it exists, into the stream's source directory."""
        staged_path = f"waiting/increment={increment_id}"
        if self._home.holds(staged_path):
            self._home.rename(staged_path, f"feed/{increment_id}")
