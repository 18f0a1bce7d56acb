"""Shared directory layout, trigger and checkpoint handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.staging import scratch_scope
from tallyshelf.sources.tables import Table
from tallyshelf.store import read_catalog
from tallyshelf.streaming.backlog import Backlog

_COMPLETE_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class StreamingJob(ABC):
    """A streaming job that reads from `data_dir` and writes tables to `<output_dir>/<name>`.

    The checkpoint is stored alongside those tables, so restarting with the same output directory
    resumes the job. `files_per_batch` limits the number of files read per micro-batch.
    """

    name: ClassVar[str]

    spark: SparkSession
    data_dir: str
    output_dir: str
    files_per_batch: int | None = None

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the streaming query from its sources to its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "30 minutes", or with `availableNow` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = self.folder / "_checkpoint"
        return (
            self.writer()
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    @property
    def folder(self) -> Folder:
        return Folder(self.spark, self.output_dir) / self.name

    def source(self, table: Table, with_file: bool = False) -> DataFrame:
        return table.stream(self.spark, self.data_dir, self.files_per_batch, with_file)

    def backlog(self, table: Table) -> Backlog:
        return Backlog(
            table,
            self.data_dir,
            self.folder,
            are_limited=self.files_per_batch is not None,
        )

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.data_dir, verify=True)

    def stored_once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Materialize a table on the first run and reuse it unchanged across restarts."""
        table_dir = self.folder / name
        if table_dir.is_marked(_COMPLETE_MARKER):
            return self.spark.read.parquet(table_dir.path)
        df = table_dir.write(compute())
        table_dir.mark(_COMPLETE_MARKER)
        return df


def foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `process_batch` with each micro-batch and its ID. Data it stages is cleaned up after the batch."""

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_in_scratch_scope)
