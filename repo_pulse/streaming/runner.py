"""Run checkpointed streaming jobs that can stop and resume without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repo_pulse.session import defaults
from repo_pulse.sources.storage import Location
from repo_pulse.sources.versioned import VersionedTable

# State has one entry per record, so use RocksDB to keep it on disk and off the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and the handler that writes its micro-batches to the tables under ``folder``.

    Attributes:
        changes: The streaming DataFrame. Aggregations emit the groups updated by each batch.
        folder: Location of the job's tables and checkpoint, which must be kept together.
        apply: Handles a batch and its label. Spark retries an unfinished batch with the same
            label, so the handler must skip writes that were already committed.
        result: Reads the current contents of the job's output table.
    """

    changes: DataFrame
    folder: Location
    apply: Callable[[DataFrame, str], None]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Without an ``interval``, stop after all available input."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch_{batch_id}")
            )
        )
        with defaults(self.changes.sparkSession, STATE_DEFAULTS):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the checkpoint, and return the result."""
        self.start().awaitTermination()
        if not (self.folder / "checkpoint").holds("commits/*"):
            # No input files have arrived yet, so apply an empty batch to create the tables.
            empty_df = self.folder.spark.createDataFrame([], self.changes.schema)
            self.apply(empty_df, "empty")
        return self.result()


def upsert_once(
    table: VersionedTable, rows: DataFrame, label: str, delete_where: str = "false"
) -> None:
    """Upsert a micro-batch unless a previous attempt already committed it."""
    if table.ends_with(label):
        # Force evaluation: Spark only saves the batch's state when its rows are computed.
        rows.write.format("noop").mode("append").save()
    else:
        table.upsert(rows, label, delete_where)
