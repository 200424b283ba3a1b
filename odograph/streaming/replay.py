"""Backfill a streaming job by replaying historical data in its original arrival order."""

from functools import reduce

from pyspark.sql import DataFrame

from odograph.functions.clock import epoch_seconds
from odograph.sources.batches import DEFAULT_BATCHES, batch_no
from odograph.storage import files
from odograph.storage.scratch import new_scratch_path
from odograph.streaming.job import StreamJob


class Replay:
    """Replay tables as file ``streams``, one batch at a time. All tables share the same arrival-time boundaries."""

    def __init__(
        self,
        *tables: DataFrame,
        arrival: str = "received_at",
        batches: int = DEFAULT_BATCHES,
    ):
        self.batches = batches
        self._spark = tables[0].sparkSession
        self._folders = [new_scratch_path(self._spark, "replay") for _ in tables]
        arrival_times = reduce(
            DataFrame.union, (table.select(arrival) for table in tables)
        )
        batch_id_col = batch_no(arrival_times, epoch_seconds(arrival), batches)
        for table, folder in zip(tables, self._folders):
            table.withColumn("batch", batch_id_col).write.partitionBy("batch").parquet(
                f"{folder}/waiting"
            )
            files.make_folder(self._spark, f"{folder}/inbox")
        self.streams = [
            self._spark.readStream.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{folder}/inbox")
            for table, folder in zip(tables, self._folders)
        ]

    def deliver(self, batch_id: int) -> None:
        """Move one staged batch of each table into its stream's input directory."""
        for folder in self._folders:
            staging_path = f"{folder}/waiting/batch={batch_id}"
            if files.exists(self._spark, staging_path):
                files.move(self._spark, staging_path, f"{folder}/inbox/{batch_id}")

    def run(self, job: StreamJob) -> DataFrame:
        """Run the job on each batch in turn, resuming from its checkpoint, and return the final result."""
        for batch_id in range(self.batches):
            self.deliver(batch_id)
            job.catch_up(*self.streams)
        return job.finish()
