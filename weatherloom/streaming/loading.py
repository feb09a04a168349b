"""Streaming ingestion into the lake and the measurements table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weatherloom.jobs.load import append_new_keys
from weatherloom.sources.parsing import parse_observations
from weatherloom.sources.warehouse import Warehouse
from weatherloom.streaming.runner import MicroBatch, start_stream


def land_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    every: str | None = None,
    header: bool = True,
) -> StreamingQuery:
    """Append each incoming CSV line to its year partition in the lake exactly once, quarantining rejected lines."""

    def append_batch(batch: MicroBatch) -> None:
        table = warehouse.observations
        if not batch.is_in(table):
            table.append(batch.rows, marks=batch.mark, gather=False)
        batch.tidy(table)

    return start_stream(
        warehouse,
        "land_lines",
        parse_observations(lines, header),
        append_batch,
        every,
        rereads=False,
    )


def load_new_keys(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append delivered readings whose (station, day, element) key is not yet in the measurements table.

    Rows are deduplicated against the target table itself, so replaying a batch is idempotent.
    """

    def load_batch(batch: MicroBatch) -> None:
        append_new_keys(warehouse, batch.rows)
        batch.tidy(warehouse.measurements)

    return start_stream(warehouse, "load_new_keys", updates, load_batch, every)
