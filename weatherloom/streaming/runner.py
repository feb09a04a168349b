"""Helpers for running streaming queries that can be safely stopped and restarted at any point.

Arbitrarily late data is accepted, so state could never be evicted from Spark's state store.
It is kept in warehouse tables instead, where it is partitioned, compressed and queryable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weatherloom.sources.table import Properties, Table
from weatherloom.sources.warehouse import Warehouse

COMPACT_EVERY_BATCHES = 50


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a named stream."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def mark(self) -> Properties:
        """The idempotency marker to commit with the batch's rows so that ``is_in`` can detect a replay."""
        return {f"stream {self.stream}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is already committed to ``table``. Spark may replay the last batch on restart."""
        last_batch_id = table.marks.get(f"stream {self.stream}", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of the checkpoint of '{self.stream}'; restore them together."
            )
        return last_batch_id == self.number

    def tidy(self, table: Table) -> None:
        """Periodically compact the small directories that micro-batch appends create in ``table``."""
        if (self.number + 1) % COMPACT_EVERY_BATCHES == 0:
            table.compact()


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
    output_mode: str = "append",
    rereads: bool = True,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch of ``stream_df``, checkpointing under the warehouse root.

    ``every`` is the trigger interval, such as '1 minute'. Without it, the query processes available data and stops.
    Set ``rereads`` if ``process_batch`` reads a batch more than once; the batch is then cached during the call.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(
                MicroBatch(name, batch_id, batch_df.persist() if rereads else batch_df)
            )
        finally:
            batch_df.unpersist()

    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
