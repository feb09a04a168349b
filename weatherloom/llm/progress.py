"""Stage checkpoints that let a long-running job resume after an interruption."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weatherloom.llm.frames import materialize_at
from weatherloom.sources.storage import Folder

_SOURCE_MARKER = "source.txt"
_FINISHED_MARKER = "finished.txt"


class StageCheckpoints:
    """Stage checkpoints, stored in ``folder``, for a job that reads the ``source`` folder.

    Each attempt at a stage writes to a new subfolder, whose name is recorded in a marker file on completion.
    Nothing is overwritten or deleted, and partial output is never read. Raises ``FileExistsError`` if ``folder``
    belongs to a different source. Changes to the source data are not detected and require a new ``folder``.
    """

    def __init__(self, spark: SparkSession, folder: str, source: str):
        self._folder = Folder(spark, folder)
        source = Folder(spark, source).resolve()
        if not self._folder.has(_SOURCE_MARKER):
            self._folder.create_text(_SOURCE_MARKER, source)
        elif (recorded_source := self._folder.read_text(_SOURCE_MARKER)) != source:
            raise FileExistsError(f"{folder} holds the results for {recorded_source}.")

    def path(self, stage: str) -> str | None:
        """Return the path of a stage's Parquet output, or None if the stage hasn't finished."""
        stage_dir = self._folder / stage
        return (
            (stage_dir / stage_dir.read_text(_FINISHED_MARKER)).path
            if stage_dir.has(_FINISHED_MARKER)
            else None
        )

    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed output, calling ``compute`` only if the stage hasn't already finished."""
        if path := self.path(stage):
            return self._folder.spark.read.parquet(path)
        stage_dir = self._folder / stage
        attempt_name = f"attempt-{uuid.uuid4().hex}"
        df = materialize_at(compute(), (stage_dir / attempt_name).path)
        stage_dir.create_text(_FINISHED_MARKER, attempt_name)
        return df
