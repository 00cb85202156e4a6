"""Write small summary tables: per-batch sketches and model evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs.batches import collect_batch_ids, exclude_batches
from ledgerline.plans.sketches import build_batch_sketches
from ledgerline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def sketch_new_batches(warehouse: Warehouse, records: DataFrame) -> None:
    """Store distinct-count sketches for new batches without rereading those already sketched."""
    if warehouse.has(tables.BATCH_SKETCHES):
        records = exclude_batches(
            records, collect_batch_ids(warehouse.read(tables.BATCH_SKETCHES))
        )
    warehouse.append(tables.BATCH_SKETCHES, build_batch_sketches(records))


def report_metric(warehouse: Warehouse, model_name: str, metric_df: DataFrame) -> None:
    """Store and log a model's holdout metric, given as a single-row DataFrame."""
    entry = metric_df.withColumns(
        {"model": F.lit(model_name), "measured_at": F.current_timestamp()}
    )
    row = warehouse.append(tables.MODEL_METRICS, entry).first()
    log.info(
        "%s: %s is %s on %d holdout rows",
        model_name,
        row.metric,
        row.metric_value,
        row.holdout_rows,
    )
