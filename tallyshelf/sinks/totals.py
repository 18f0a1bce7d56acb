"""Running totals per sale date and product, updated exactly once per streaming batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder

_BUFFER_NAMES = ("a", "b")
_BATCH_MARKER = "_BATCH"


@dataclass(frozen=True)
class DailyTotals:
    """Incremental totals. A batch reads one row per product for each of its dates, regardless of history size.

    Each date partition is double-buffered. A batch reads the buffer committed by an earlier batch
    and overwrites the other, so it is safe to interrupt or replay. Batches must arrive in order.
    """

    folder: Folder
    measures: Sequence[str]

    def add(self, df: DataFrame, days: Sequence[date], batch_id: int) -> DataFrame:
        """Add the measures in `df`, whose rows must fall within `days`, and return the updated totals for those days."""
        source_buffers = {day: self._newest(day, before=batch_id) for day in days}
        target_buffers = {
            day: "b" if source == "a" else "a" for day, source in source_buffers.items()
        }
        previous_df = self._read(source_buffers)
        is_target_b = col("sale_date").isin(
            [day for day, target in target_buffers.items() if target == "b"]
        )
        # A placeholder row per date ensures that its target buffer is overwritten, including the stale marker.
        placeholders_df = self.folder.spark.range(0, 1, 1, 1).select(
            explode(lit(list(days)).cast("array<date>"))
        )
        (
            previous_df.union(df.select(previous_df.columns))
            .unionByName(placeholders_df.toDF("sale_date"), allowMissingColumns=True)
            .groupBy("sale_date", "product_id")
            .agg(*(F.sum(measure).alias(measure) for measure in self.measures))
            .hint("rebalance", "sale_date")
            .withColumn("copy", when(is_target_b, "b").otherwise("a"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_date", "copy")
            .parquet(self.folder.path)
        )
        for day, target in target_buffers.items():
            self._copy(day, target).mark(f"{_BATCH_MARKER}={batch_id}")
        return self._read(target_buffers)

    def read(self) -> DataFrame:
        return self._read({day: self._newest(day) for day in self._table.dates()})

    @property
    def _table(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.folder, "sale_date")

    def _copy(self, day: date, buffer_name: str) -> Folder:
        return self._table.partition(day) / f"copy={buffer_name}"

    def _newest(self, day: date, before: float = float("inf")) -> str | None:
        committed = [
            (int(batch_id), name)
            for name in _BUFFER_NAMES
            for batch_id in self._copy(day, name).values(_BATCH_MARKER)
        ]
        return max(
            (entry for entry in committed if entry[0] < before), default=(None, None)
        )[1]

    def _read(self, buffer_by_day: dict[date, str | None]) -> DataFrame:
        schema = "sale_date date, product_id bigint, " + ", ".join(
            f"{measure} bigint" for measure in self.measures
        )
        folders = [self._copy(day, name) for day, name in buffer_by_day.items() if name]
        return self._table.read_folders(schema, folders).dropna(
            how="all", subset=list(self.measures)
        )
