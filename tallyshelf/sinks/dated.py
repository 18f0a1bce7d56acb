"""Date-partitioned tables in which a rerun overwrites only its own partitions."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import unix_date
from pyspark.sql.types import StructType

from tallyshelf.sinks.files import Folder


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by `date_column`.

    Set `few_rows` if each partition has a small, fixed number of rows. Such writes are dominated by file
    creation, so they are distributed across the cluster instead of being split into tasks by data size.
    """

    folder: Folder
    date_column: str
    few_rows: bool = False

    def dates(self) -> list[date]:
        return [self._parse(value) for value in self.folder.values(self.date_column)]

    def dates_in(self, paths: Iterable[str]) -> list[date]:
        """Extract the sorted, distinct partition dates from the given file or subdirectory paths."""
        return sorted(
            {
                self._parse(path.rpartition(f"/{self.date_column}=")[2].split("/")[0])
                for path in paths
            }
        )

    def partition(self, day: date) -> Folder:
        return self.folder / f"{self.date_column}={day}"

    def read(
        self, schema: StructType | str, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the columns in `schema` from all partitions, or from `days` without listing other partitions' files."""
        if days is None:
            return self.read_folders(
                schema, [self.folder] if self.folder.exists() else []
            )
        return self.read_folders(
            schema, [self.partition(day) for day in self._stored(days)]
        )

    def read_folders(
        self, schema: StructType | str, folders: Sequence[Folder]
    ) -> DataFrame:
        """Read the columns in `schema` from the given table directories, which must exist."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [folder.path for folder in folders]
        reader = self._reader().schema(schema)
        if paths:
            reader = reader.option("basePath", self.folder.path)
        return reader.load(paths).select(schema.names)

    def replace(self, rows: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for `days` with `rows`. All rows must fall within those dates."""
        if len(days) == 1:
            self._writer(rows.drop(self.date_column)).save(self.partition(days[0]).path)
        elif days:
            self.replace_where(rows, lambda day: day in days)

    def replace_where(self, rows: DataFrame, predicate: Callable[[date], bool]) -> None:
        """Overwrite all partitions whose date matches `predicate` with `rows`."""
        target_partitions = [
            self.partition(day) for day in self.dates() if predicate(day)
        ]

        def list_files() -> set[str]:
            return (
                set(self.read_folders(rows.schema, target_partitions).inputFiles())
                if target_partitions
                else set()
            )

        files_before = list_files()
        self._write_by_date(rows, "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for day in self.dates_in(files_before & list_files()):
            self.replace(rows.limit(0), [day])

    def replace_all(self, rows: DataFrame) -> None:
        self._write_by_date(rows, "static")

    def publish(self, rows: DataFrame, days: Sequence[date]) -> DataFrame:
        """Overwrite the partitions for `days` and read back the written rows."""
        self.replace(rows, days)
        return self.read(rows.schema, days)

    def publish_date(self, rows: DataFrame, day: date) -> DataFrame:
        """Like `publish`, but for a single partition. `rows` may omit the date column."""
        return self.publish(rows, [day])

    def _stored(self, days: Sequence[date]) -> list[date]:
        """Return the dates in `days` whose partition exists, using a single listing for multiple dates."""
        if len(days) <= 1:
            return [day for day in days if self.partition(day).exists()]
        return sorted(set(days).intersection(self.dates()))

    @staticmethod
    def _parse(value: str) -> date:
        return date.fromisoformat(value)

    def _write_by_date(self, rows: DataFrame, overwrite_mode: str) -> None:
        """Repartition by date before writing to avoid small files. The rebalance hint splits large partitions."""
        if self.few_rows:
            num_partitions = self.folder.spark.sparkContext.defaultParallelism
            repartitioned_df = rows.repartitionById(
                num_partitions, unix_date(self.date_column)
            )
        else:
            repartitioned_df = rows.hint("rebalance", self.date_column)
        writer = self._writer(repartitioned_df).option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(self.date_column).save(self.folder.path)

    def _reader(self) -> DataFrameReader:
        return self.folder.spark.read.format("parquet")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").mode("overwrite")


class TimestampPartitionedTable(DatePartitionedTable):
    """A table partitioned by timestamp. Methods take `format_path_timestamp` strings in place of dates."""

    _parse = staticmethod(str)


_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class DatePartitionedCsv(DatePartitionedTable):
    """A date-partitioned table stored as standard CSV with a header. Data round-trips losslessly.

    Nulls are written as empty fields and empty strings as `""`. Embedded quotes are doubled.
    """

    def _reader(self) -> DataFrameReader:
        # Spark reads any field equal to `nullValue` as null, which by default includes quoted empty strings.
        # With a sentinel that never occurs in the data, only unquoted empty fields are read as null.
        reader = self.folder.spark.read.format("csv").options(**_CSV_OPTIONS)
        return reader.options(
            multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("csv").mode("overwrite").options(**_CSV_OPTIONS)
