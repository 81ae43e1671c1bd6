"""Base class for the streaming jobs.

Statements can arrive months late and must still be processed, so a watermark could never evict state. The jobs
therefore keep their state in stored tables rather than in executor memory, and update them from
``foreachBatch`` with the same skew-safe operators as the batch reports. Every commit is labelled with its batch
id. When Spark replays a batch after a restart, tables that already committed it skip it and the rest apply it.
Batch ids are only meaningful within one checkpoint, so writing to the tables from any other is rejected.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdfast.sources.files import SharedPath
from holdfast.sources.schemas import SCHEMAS

# By default, Spark silently skips files that are more than a week older than the newest file.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class CheckpointMismatch(RuntimeError):
    """A job's tables were written under a checkpoint other than its current one."""


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in ``folder``. A new job on the same folder resumes it."""

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.inbox = f"{folder}/inbox"
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the tables. Must be idempotent for a given ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the batches processed so far."""

    def watch(self, input_path: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the Parquet files under ``input_path`` using the source table's declared schema."""
        options = (
            {**_FILE_SOURCE_OPTIONS, "maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else _FILE_SOURCE_OPTIONS
        )
        return (
            self.spark.readStream.schema(SCHEMAS[self.source])
            .options(**options)
            .parquet(input_path)
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self._claim_tables()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._claim_tables()
            self.apply(batch_df, f"batch-{batch_id}")

        writer = stream_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, input_path: str, files_per_batch: int | None = None) -> None:
        """Process all new files under ``input_path``, then stop."""
        self.start(self.watch(input_path, files_per_batch)).awaitTermination()

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the current batch. The next batch overwrites it, so files do not accumulate."""
        path = f"{self.folder}/work/{name}"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def _claim_tables(self) -> None:
        """Record the checkpoint id in a marker next to the tables, or raise if a different id is already recorded."""
        metadata = SharedPath(self.spark, self.checkpoint) / "metadata"
        job_path = SharedPath(self.spark, self.folder)
        current_marker = (
            f"fed-by-{json.loads(metadata.read_text())['id']}"
            if metadata.exists()
            else None
        )
        if set(job_path.children("fed-by-*")) - {current_marker}:
            raise CheckpointMismatch(
                f"The tables in {self.folder} were filled under a checkpoint that is gone, so it is unknown which "
                f"files they hold. Restore {self.checkpoint}, or start the job in a new folder and backfill it."
            )
        if current_marker:
            (job_path / current_marker).mark_complete()
