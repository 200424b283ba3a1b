"""Base class and helpers for streaming jobs: checkpointing, stored tables and exactly-once micro-batch writes.

After a restart, Spark replays the last micro-batch with the same ID. Each table tracks its committed batch IDs, so
completed writes are skipped and only the remaining ones are applied.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from odograph.functions.clock import DAY, from_epoch_seconds, period_index
from odograph.sources.cleaning import clean_points, is_on_time
from odograph.storage.scratch import temporary_tables
from odograph.storage.stored_table import StoredTable

# The watermark starts at the Unix epoch and drops earlier rows, so event times are shifted forward exactly 2000 years.
_EVENT_TIME_OFFSET_S = 730_485 * DAY


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint in ``job_dir``. A new instance on that directory resumes it."""

    output_mode = "append"

    # Compact each table after this many micro-batches to keep reads cheap.
    batches_per_compaction = 64

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir
        self._tables: list[StoredTable] = []

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def finish(self) -> DataFrame:
        """Return the final result once all input is processed. Jobs that buffer rows flush them here."""
        return self.result()

    def start(
        self, *streams: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the streaming query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        **partition_options: str | int,
    ) -> StoredTable:
        self._tables.append(
            StoredTable(
                self.spark, f"{self.folder}/{name}", schema, keys, **partition_options
            )
        )
        return self._tables[-1]

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(self.spark):
            self.store(batch_df, batch_id)
        for table in self._tables:
            table.compact(self.batches_per_compaction)


def merge_stateful_output(
    table: StoredTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a micro-batch produced by Spark's stateful operators."""
    if table.has(batch_id):
        # Stateful operators only commit their state when their output is consumed, even for a replayed batch.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.merge(batch_id, batch_df)


def filter_on_time_points(points: DataFrame) -> DataFrame:
    """Clean the points and drop late arrivals. Lateness is evaluated per row, so it is independent of batch size."""
    return clean_points(points, "received_at").where(is_on_time("recorded_at"))


def to_event_time(time_col: str, granularity_s: int = 1) -> Column:
    """Floor a wall-clock time and convert it to a shifted timestamp for watermarking, in any session time zone."""
    return F.timestamp_seconds(
        period_index(time_col, granularity_s) * granularity_s + _EVENT_TIME_OFFSET_S
    )


def from_event_time(event_time_col: str) -> Column:
    """Convert a timestamp produced by ``to_event_time`` back to wall-clock time."""
    return from_epoch_seconds(F.unix_seconds(event_time_col) - _EVENT_TIME_OFFSET_S)
