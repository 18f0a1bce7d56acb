"""Detect when a stream has caught up with landed files, for results that must not depend on file order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyshelf.ranges import RangeCover
from tallyshelf.sinks.files import Folder
from tallyshelf.sinks.metering import ObservedRows
from tallyshelf.sinks.packing import BATCH_ID_COLUMN
from tallyshelf.sources.landing import FILE_LIST_SCHEMA, LandingZone
from tallyshelf.sources.tables import LANDED_AT, SOURCE_FILE, Table

# Manifest entries per Parquet page. Manifests are sorted by landing time, so scans can skip whole pages.
FILES_PER_PAGE = 100


class Backlog:
    """Track a table's files that were unprocessed when the stream started or the current backlog was created.

    Files that land later belong to the next backlog, so each backlog completes even on a busy feed.

    There are two append-only tables under `_manifest`: `waiting` lists each backlog's files once, and `read` lists
    each batch's files. A batch looks up only its own files in `waiting` and decrements the remaining count. The
    landing directory is listed at startup, and for later backlogs only if batch size is capped (`are_limited`).
    Earlier batches' file lists are read only at startup, or when a file's landing time is out of order.
    """

    def __init__(
        self, table: Table, data_dir: str, folder: Folder, are_limited: bool = True
    ) -> None:
        self._landing = LandingZone(folder.spark, table, data_dir)
        self._are_limited = are_limited
        self._lists = folder / "_manifest" / "waiting"
        self._read = folder / "_manifest" / "read"
        self._number = max(map(int, self._lists.values("backlog")), default=0)
        self._left, self._newest_known = 0, -1
        self._begin(self._landing.files(), self._read.read(FILE_LIST_SCHEMA))

    def ends_with(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Record a batch's source files and return whether the backlog is complete. The batch must be unfiltered."""
        observed = ObservedRows(
            batch_df.select(SOURCE_FILE, LANDED_AT).distinct(),
            first=F.min(LANDED_AT),
            last=F.max(LANDED_AT),
        )
        batch_files = (self._read / f"{BATCH_ID_COLUMN}={batch_id}").write(
            observed.rows
        )
        if not observed["count"] or not (self._left or self._are_limited):
            return not self._left
        if not self._left:
            # The stream reads the oldest files first, so no file older than this batch is still pending.
            is_recent = col(LANDED_AT) >= observed["first"]
            processed_files = (
                batch_files
                if observed["first"] > self._newest_known
                else self._read.read(FILE_LIST_SCHEMA).where(is_recent)
            )
            self._begin(self._landing.files().where(is_recent), processed_files)
        elif observed["last"] > self._newest_known:
            # The stream is past the backlog, so the remaining files were removed before they could be read.
            self._left, self._newest_known = 0, observed["last"]
        else:
            self._left -= (
                self.waiting(observed["first"], observed["last"])
                .join(batch_files, SOURCE_FILE, "left_semi")
                .count()
            )
        return not self._left

    def waiting(self, start_time: int, end_time: int) -> DataFrame:
        """Return the current backlog's files that landed in the inclusive time range, processed or not."""
        return self._list.read(FILE_LIST_SCHEMA).where(
            col(LANDED_AT).between(start_time, end_time)
        )

    @property
    def _list(self) -> Folder:
        return self._lists / f"backlog={self._number}"

    def _begin(self, landed_files: DataFrame, processed_files: DataFrame) -> None:
        file_status = landed_files.join(
            processed_files.select(SOURCE_FILE, lit(True).alias("is_read")),
            SOURCE_FILE,
            "left",
        )
        unread_landed_at = when(col("is_read").isNull(), col(LANDED_AT))
        max_landed_at, min_unread_at, max_unread_at = file_status.agg(
            F.max(LANDED_AT), F.min(unread_landed_at), F.max(unread_landed_at)
        ).first()
        self._newest_known = max(self._newest_known, max_landed_at or 0)
        if min_unread_at is None:
            return
        # Empty files never appear in a batch, so exclude them from the manifest.
        unread_rows = self._landing.rows_of(
            file_status.where("is_read IS NULL"),
            RangeCover(((min_unread_at, max_unread_at),)),
        )
        manifest = ObservedRows(
            unread_rows.select(SOURCE_FILE, LANDED_AT)
            .distinct()
            .sortWithinPartitions(LANDED_AT)
        )
        self._number += 1
        manifest.rows.write.option(
            "parquet.page.row.count.limit", FILES_PER_PAGE
        ).parquet(self._list.path)
        self._left = manifest["count"]
