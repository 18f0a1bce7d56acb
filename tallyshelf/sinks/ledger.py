"""An append-only table that deduplicates late and redelivered rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_format, lit
from pyspark.sql.types import StructType, TimestampNTZType

from tallyshelf.functions.dates import epoch_seconds
from tallyshelf.ranges import RangeCover
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.packing import BATCH_ID_COLUMN, PartitionFiles, CompactedTable
from tallyshelf.sinks.staging import persisted
from tallyshelf.sources.tables import ORDER_FEED

# The locator as an integer, because Parquet scans do not push down filters on TIMESTAMP_NTZ columns.
_POSITION_COLUMN = "_position"


@dataclass(frozen=True)
class Ledger:
    """A table partitioned by `<date>/<batch>` and unique on `key`. Duplicates share a date and `locator`.

    Duplicates can arrive arbitrarily late, so no watermark applies and a state store would have to
    keep every key forever. Batches are deduplicated against the table itself instead. The locator is a
    timestamp or ID column that advances across batches, such as the first arrival time. Files are sorted
    by it, so a batch reads only the stored keys near its own locator values. A replayed batch overwrites
    its own partitions, so appends are idempotent.
    """

    table: DatePartitionedTable
    schema: str
    key: Sequence[str] = ("line_id",)
    locator: str = "line_id"

    def append(self, df: DataFrame, batch_id: int) -> list[date]:
        """Append the rows not already stored by another batch, and return the dates written."""
        df = df.select(self._columns.names)
        if not self.table.folder.exists():
            return self.store(self.unseen(df, batch_id), batch_id)
        with persisted(df):
            return self.store(self.unseen(df, batch_id), batch_id)

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate by key and drop keys stored by other batches. Evaluates `df` up to three times."""
        # Deduplicate map-side first, so that a burst of duplicates never reaches the join.
        deduped_df = df.dropDuplicates(list(self.key))
        if not self.table.folder.exists():
            return deduped_df
        dates_df = df.select(self.table.date_column).dropna().distinct()
        date_rows, locator_ranges = run_concurrently(
            df.sparkSession, dates_df.collect, lambda: self.cover(df)
        )
        days = [day for (day,) in date_rows]
        return deduped_df.join(
            self.read(days, locator_ranges).where(col(BATCH_ID_COLUMN) != batch_id),
            list(self.key),
            "left_anti",
        )

    def store(self, new_df: DataFrame, batch_id: int) -> list[date]:
        """Overwrite the batch's partitions with the output of `unseen`, and return the dates written."""
        date_column = self.table.date_column
        df = new_df.select(
            *self._columns.names, self._position().alias(_POSITION_COLUMN)
        )
        self._withdraw_earlier_attempt(df.drop(date_column), batch_id)
        self._write(
            df.hint("rebalance", date_column).withColumn(BATCH_ID_COLUMN, lit(batch_id))
        )
        return self._dates_of(batch_id)

    def store_history(self, df: DataFrame, delivery_date: Column) -> None:
        """Backfill a ledger that has had no appends yet, writing one batch per delivery date.

        These batches get negative IDs, such as -20250630, to avoid colliding with streaming batch IDs.
        """
        batch_id = -date_format(delivery_date, "yyyyMMdd").cast("bigint")
        columns = [
            *self._columns.names,
            self._position().alias(_POSITION_COLUMN),
            batch_id.alias(BATCH_ID_COLUMN),
        ]
        deduped_df = df.select(columns).dropDuplicates(list(self.key))
        self._write(
            deduped_df.hint("rebalance", self.table.date_column, BATCH_ID_COLUMN)
        )

    def compact(self, days: Sequence[PartitionFiles], target_bytes: int) -> list[date]:
        """Compact small files in the given partitions, sorted by locator, and return the dates compacted."""
        return self.stored.compact(days, target_bytes, _POSITION_COLUMN)

    @property
    def stored(self) -> CompactedTable:
        return CompactedTable(
            self.table,
            f"{self.schema}, {BATCH_ID_COLUMN} bigint, {_POSITION_COLUMN} bigint",
        )

    def read(
        self,
        days: Sequence[date] | None = None,
        locator_ranges: RangeCover | None = None,
    ) -> DataFrame:
        """Read the stored rows with their `batch_id`, optionally filtered by date and locator range."""
        df = self.stored.read(days)
        return (
            df
            if locator_ranges is None
            else df.where(locator_ranges.contains(_POSITION_COLUMN))
        ).drop(_POSITION_COLUMN)

    def read_batch(self, days: Sequence[date], batch_id: int) -> DataFrame:
        """Read one batch's rows for the given dates without scanning other batches."""
        return self.table.read_folders(
            self.schema, [self._folder(day, batch_id) for day in days]
        )

    def cover(self, df: DataFrame) -> RangeCover:
        """Return ranges covering the locator values in `df`, with timestamps as epoch seconds."""
        return RangeCover.of(df, self._position())

    @property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _position(self) -> Column:
        is_timestamp = self._columns[self.locator].dataType == TimestampNTZType()
        return epoch_seconds(col(self.locator)) if is_timestamp else col(self.locator)

    def _write(self, df: DataFrame) -> None:
        (
            df.sortWithinPartitions(
                self.table.date_column, BATCH_ID_COLUMN, _POSITION_COLUMN
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.table.date_column, BATCH_ID_COLUMN)
            .parquet(self.table.folder.path)
        )

    def _folder(self, day: date, batch_id: int) -> Folder:
        return self.table.partition(day) / f"{BATCH_ID_COLUMN}={batch_id}"

    def _dates_of(self, batch_id: int) -> list[date]:
        return self.table.dates_in(
            self.table.folder.matches(
                f"{self.table.date_column}=*/{BATCH_ID_COLUMN}={batch_id}"
            )
        )

    def _withdraw_earlier_attempt(self, df: DataFrame, batch_id: int) -> None:
        """Clear this batch's previous output. A replay may contain different rows if the catalog changed."""
        start_markers = self.table.folder / "_begun"
        if start_markers.is_marked(str(batch_id)):
            for day in self._dates_of(batch_id):
                self._folder(day, batch_id).write(df.limit(0))
        start_markers.mark(str(batch_id))


def create_line_ledger(folder: Folder) -> Ledger:
    """Create a ledger of feed lines partitioned by sale date, with only the columns needed for sales metrics."""
    schema = """line_id bigint, received_at timestamp_ntz, order_id bigint, product_id bigint, quantity int,
        revenue_ticks bigint, sale_date date"""
    return Ledger(
        DatePartitionedTable(folder, "sale_date"), schema, locator="received_at"
    )


def create_full_line_ledger(folder: Folder) -> Ledger:
    """Create a ledger of feed lines partitioned by sale date, with every field in the point-of-sale feed."""
    schema = f"{ORDER_FEED.schema.toDDL()}, line_total double, sale_date date"
    return Ledger(
        DatePartitionedTable(folder, "sale_date"), schema, locator="received_at"
    )
