"""List a table's landing zone files as a DataFrame, without collecting their paths into a list."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyshelf.ranges import RangeCover
from tallyshelf.sinks.files import Folder
from tallyshelf.sources.tables import LANDED_AT, SOURCE_FILE, Table, with_source_file

FILE_LIST_SCHEMA = f"{SOURCE_FILE} string, {LANDED_AT} bigint"


@dataclass(frozen=True)
class LandingZone:
    spark: SparkSession
    table: Table
    data_dir: str

    def files(self) -> DataFrame:
        """Return one row per file with the `FILE_LIST_SCHEMA` columns and `length`, without opening any file."""
        listing_df = self.spark.read.format("binaryFile").load(self._folder.path)
        return with_source_file(listing_df).select(SOURCE_FILE, LANDED_AT, "length")

    def rows_of(
        self, files_df: DataFrame, time_ranges: RangeCover | None = None
    ) -> DataFrame:
        """Read the files in `files_df` (`FILE_LIST_SCHEMA`), tagging each row with its source file.

        Only files that landed within `time_ranges` are opened. By default, the ranges are derived from `files_df`.
        """
        df = with_source_file(self._folder.read(self.table.schema))
        pruned_df = df.where(
            (time_ranges or RangeCover.of(files_df, LANDED_AT)).contains(LANDED_AT)
        )
        return pruned_df.join(files_df, SOURCE_FILE, "left_semi")

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.table.path(self.data_dir))
