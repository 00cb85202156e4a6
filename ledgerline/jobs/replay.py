"""Replay bronze in checkpointed batch ranges so that an interrupted job can resume."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.jobs.batches import filter_batches
from ledgerline.runtime import REPLAY_RECORDS, run_concurrently
from ledgerline.sources.scratch import scratch_scope
from ledgerline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Replay:
    """A run of `job` that resumes an unfinished run with the same `fingerprint`.

    The fingerprint must cover every input that affects the result, other than the batches.
    """

    def __init__(self, warehouse: Warehouse, job: str, fingerprint: str) -> None:
        self._warehouse, self._job = warehouse, job
        self._note = f"unfinished {job}"
        digest = sha256(fingerprint.encode()).hexdigest()[:32]
        unfinished_id = warehouse.input_version(self._note)
        self._resumes = unfinished_id.startswith(digest)
        self._id = unfinished_id if self._resumes else f"{digest}-{uuid.uuid4().hex}"

    def run(
        self,
        sizes: DataFrame,
        process_batches: Callable[[list[str]], object],
        budget: float = math.inf,
    ) -> bool:
        """Call `process_batches` on each range of pending batches in `sizes`.

        Each range is committed atomically with its `REPLAY_LOG` entries. A batch is reprocessed if
        its ``record_count`` has changed since it was logged. No new range starts once `budget`
        records have been processed. Returns True if all batches are complete.
        """
        warehouse = self._warehouse
        spark = self._warehouse.spark
        pending = sizes
        if self._resumes:
            completed = warehouse.read(tables.REPLAY_LOG).filter(
                F.col("replay_id") == self._id
            )
            pending = sizes.join(completed, ["batch_id", "record_count"], "left_anti")
        pending_sizes = dict(sorted(pending.collect()))
        for batch_ids in batch_ranges(
            pending_sizes, min(budget, REPLAY_RECORDS.of(spark))
        ):
            if budget <= 0:
                return False
            budget -= sum(pending_sizes[batch_id] for batch_id in batch_ids)
            metadata = {
                "job": self._job,
                "replay_id": self._id,
                "first_batch_id": batch_ids[0],
            }
            entries = filter_batches(sizes, batch_ids).withColumn(
                "replayed_at", F.current_timestamp()
            )
            entries = entries.withColumns(
                {name: F.lit(value) for name, value in metadata.items()}
            )
            with scratch_scope(spark), warehouse.transaction():
                warehouse.claim_input(self._note, self._id)
                append_log = partial(warehouse.append, tables.REPLAY_LOG, entries)
                run_concurrently(spark, partial(process_batches, batch_ids), append_log)
            log.info(
                "%s: finished batches %s to %s", self._job, batch_ids[0], batch_ids[-1]
            )
        return True

    def finish(self) -> None:
        """Mark the run as complete so that the next one starts from the first batch."""
        with self._warehouse.transaction():
            self._warehouse.claim_input(self._note, "")


def batch_ranges(sizes: Mapping[str, int], max_records: float) -> Iterator[list[str]]:
    """Yield consecutive batch ranges of up to `max_records`; an oversized batch gets its own."""
    batch_ids, record_count = [], 0
    for batch_id, size in sizes.items():
        if batch_ids and record_count + size > max_records:
            yield batch_ids
            batch_ids, record_count = [], 0
        batch_ids.append(batch_id)
        record_count += size
    if batch_ids:
        yield batch_ids
