"""Base class for streaming jobs, covering state storage and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hopweave.plans.checkpoints import scratch_path, scratch_scope
from hopweave.sources.versioned import VersionedTable


class StreamJob(ABC):
    """Applies micro-batches to versioned tables under ``folder`` with exactly-once semantics.

    Batch n reads the tables as they were before version n + 1 and writes that version; version 0
    is reserved for the initial state. On restart, Spark replays the unfinished batch from the
    checkpoint in the same folder. The replay is idempotent: it sees the same inputs, and tables
    that already have its version skip the write. To resume, create the job on the same folder and
    start it again.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._query: StreamingQuery | None = None
        self._rows_read, self._counted_batch = 0, -1

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, whose output is passed to :meth:`absorb`."""

    @abstractmethod
    def absorb(self, batch: DataFrame, version: int) -> None:
        """Process a micro-batch and write ``version`` of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start consuming ``stream``; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream.observe("input", F.count("*").alias("rows")))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        self._query = (writer.trigger(**trigger) if trigger else writer).start()
        return self._query

    def count_rows_read(self) -> int:
        """Return the total input rows of this instance's completed batches, counting each once."""
        for progress in self._query.recentProgress if self._query else ():
            if (
                progress.batchId > self._counted_batch
                and "input" in progress.observedMetrics
            ):
                self._rows_read += progress.observedMetrics["input"].rows
                self._counted_batch = progress.batchId
        return self._rows_read

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, **options: Sequence[str]) -> VersionedTable:
        """Open a versioned table in the job's folder."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, **options)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark retains progress only for recent batches, so accumulate the count on every batch.
        self.count_rows_read()
        # Materializing the batch runs its stateful operators once, however often it is read, and
        # moves the remaining work to a session with adaptive query execution enabled.
        with scratch_scope(self.spark):
            path = scratch_path(self.spark, "batch")
            batch.write.parquet(path)
            self.absorb(
                self.spark.read.schema(batch.schema).parquet(path), batch_id + 1
            )
