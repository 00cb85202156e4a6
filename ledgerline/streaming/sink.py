"""Apply a stream's micro-batches to a warehouse exactly once.

These streams must not drop late data, so a watermark could never evict state from a state store.
State is kept in warehouse tables instead, where it is columnar, queryable and does not have to fit
on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.scratch import scratch_scope
from ledgerline.sources.warehouse import Warehouse

# Spark sets this on the query's thread. The ID is stable across restarts from the same checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` per micro-batch, resuming from checkpoint `name`.

    A micro-batch's writes and epoch ID are committed atomically, so a batch replayed after a
    restart is either applied for the first time or skipped. Without a trigger `interval` such as
    ``"1 minute"``, the query stops once it has processed all available data.
    """

    def process_batch_once(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        with scratch_scope(warehouse.spark), warehouse.transaction():
            if warehouse.claim_epoch(f"{name}/{query_id}", epoch_id):
                process_batch(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{warehouse.path}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
