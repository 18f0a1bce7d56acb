"""Small-file compaction for a table where each batch appends files under `<date>/<batch>`.

A date partition is rewritten into a few large files under `_packed/<date>/<run>`. Once the output is verified,
a marker commits it in place of its source files. Nothing is moved or deleted, so a failure at any
point leaves every row readable exactly once, and a stream can keep appending concurrently.

A plain Parquet read ignores these markers and would miss rows once the superseded files are deleted. Each
compacted partition therefore gets a notice file alongside its batches that makes such reads fail.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, concat_ws, lit, pmod, xxhash64

from tallyshelf.functions.exact import to_wide_decimal
from tallyshelf.session import run_concurrently
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder

BATCH_ID_COLUMN = "batch_id"

_COMPACTION_RUN_COLUMN = "pack_run"
_REPLACED_MANIFEST = "_replaced.json"
_VERIFIED_MARKER = "_CHECKED"
_NOTICE_FILE = "PACKED-read-through-the-ledger.parquet"


@dataclass(frozen=True)
class PartitionFiles:
    """A date partition's data files and their sizes: compacted (`packed`) and appended since (`loose`).

    `replaced` lists batch files that still exist but have been superseded by compacted files.
    """

    day: date
    packed: dict[str, int]
    loose: dict[str, int]
    replaced: list[str]

    @property
    def count(self) -> int:
        return len(self.packed) + len(self.loose)

    def needed(self, target_bytes: int) -> int:
        """Return the target file count: the total size divided by `target_bytes`, rounded up."""
        return math.ceil(sum((self.packed | self.loose).values()) / target_bytes)


@dataclass(frozen=True)
class CompactedTable:
    """A unified view of batch files and compacted files. `schema` includes the date column and `batch_id`."""

    batches: DatePartitionedTable
    schema: str

    def dates(self) -> list[date]:
        return sorted({*self.batches.dates(), *self._packs.dates()})

    def files(self, day: date) -> PartitionFiles:
        batch_files = self.batches.partition(day).sizes(f"{BATCH_ID_COLUMN}=*/part-*")
        verified_markers = self._packs.partition(day).matches(
            f"{_COMPACTION_RUN_COLUMN}=*/{_VERIFIED_MARKER}"
        )
        if not verified_markers:
            return PartitionFiles(day, {}, batch_files, [])
        run_folder = self._pack(day, max(map(_parse_folder_number, verified_markers)))
        replaced_paths = set(json.loads(run_folder.read_text(_REPLACED_MANIFEST)))
        uncompacted_files = {
            path: size
            for path, size in batch_files.items()
            if _partition_relative_path(path) not in replaced_paths
        }
        return PartitionFiles(
            day,
            run_folder.sizes("part-*"),
            uncompacted_files,
            sorted(batch_files.keys() - uncompacted_files.keys()),
        )

    def superseded(self, partition: PartitionFiles) -> list[str]:
        """List a partition's obsolete files. The table owner can delete them once in-flight reads finish."""
        compacted_paths = self._packs.partition(partition.day).matches(
            f"{_COMPACTION_RUN_COLUMN}=*/part-*"
        )
        return partition.replaced + [
            path for path in compacted_paths if path not in partition.packed
        ]

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read each row exactly once, optionally restricted to the given dates."""
        compacted_days = set(self._packs.dates())
        if not compacted_days:
            return self.batches.read(self.schema, days)
        requested_days = set(self.dates() if days is None else days)
        uncompacted_df = self.batches.read(
            self.schema, sorted(requested_days - compacted_days)
        )
        return uncompacted_df.union(
            self._read_files(
                [self.files(day) for day in sorted(requested_days & compacted_days)]
            )
        )

    def compact(
        self, days: Sequence[PartitionFiles], target_bytes: int, sort_column: str
    ) -> list[date]:
        """Compact and sort partitions that have new files and exceed their target file count. Return their dates."""
        if target_bytes < 1:
            raise ValueError("the target size of a file must be positive")
        to_compact = [
            partition
            for partition in days
            if partition.loose and partition.count > partition.needed(target_bytes)
        ]
        if not to_compact:
            return []
        run_id = self._begin_run()
        source_df = self._read_files(to_compact)
        self._write(
            source_df,
            {partition.day: partition.needed(target_bytes) for partition in to_compact},
            sort_column,
            run_id,
        )

        run_folders = [self._pack(partition.day, run_id) for partition in to_compact]
        compacted_df = self._packs.read_folders(
            self.schema,
            [run_folder for run_folder in run_folders if run_folder.exists()],
        )
        expected, actual = run_concurrently(
            source_df.sparkSession,
            lambda: self._checksums(source_df),
            lambda: self._checksums(compacted_df),
        )
        for partition, run_folder in zip(to_compact, run_folders):
            if expected.get(partition.day) != actual.get(partition.day):
                raise RuntimeError(
                    f"the packed copy of {partition.day} differs from its rows, and was not put to use"
                )
            run_folder.write_text(
                _REPLACED_MANIFEST,
                json.dumps(
                    [
                        _partition_relative_path(path)
                        for path in (*partition.replaced, *partition.loose)
                    ]
                ),
            )
            self._bar_plain_reads(partition.day)
            run_folder.mark(_VERIFIED_MARKER)
        return [partition.day for partition in to_compact]

    @property
    def _packs(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.batches.folder / "_packed", self.batches.date_column
        )

    def _pack(self, day: date, run_id: int) -> Folder:
        return self._packs.partition(day) / f"{_COMPACTION_RUN_COLUMN}={run_id}"

    def _bar_plain_reads(self, day: date) -> None:
        partition_folder = self.batches.partition(day)
        partition_folder.mark(
            _NOTICE_FILE,
            b"This date's rows have been packed. A plain read would not find them all.\n",
        )

    def _begin_run(self) -> int:
        """Allocate a run ID not used by any earlier run, including incomplete ones."""
        start_markers = self._packs.folder / "_begun"
        run_id = (
            max(map(int, start_markers.values(_COMPACTION_RUN_COLUMN)), default=0) + 1
        )
        start_markers.mark(f"{_COMPACTION_RUN_COLUMN}={run_id}")
        return run_id

    def _read_files(self, days: Sequence[PartitionFiles]) -> DataFrame:
        """Read the partitions' active files. Files from a batch replayed after compaction override its compacted rows."""

        def read_paths(table: DatePartitionedTable, paths: list[str]) -> DataFrame:
            return table.read_folders(
                self.schema, [Folder(table.folder.spark, path) for path in paths]
            )

        uncompacted_df = read_paths(
            self.batches, [path for partition in days for path in partition.loose]
        )
        compacted_df = read_paths(
            self._packs, [path for partition in days for path in partition.packed]
        )
        newer_batch_keys = {
            f"{partition.day}/{_parse_folder_number(path)}"
            for partition in days
            if partition.packed
            for path in partition.loose
        }
        return uncompacted_df.union(
            compacted_df.where(
                ~concat_ws("/", self.batches.date_column, BATCH_ID_COLUMN).isin(
                    sorted(newer_batch_keys)
                )
            )
        )

    def _write(
        self, df: DataFrame, file_counts: dict[date, int], sort_column: str, run_id: int
    ) -> None:
        """Write all dates in one job with one task per output file, so large partitions are written in parallel."""
        date_column = self.batches.date_column
        date_position = array_position(lit(list(file_counts)), col(date_column))
        offsets = lit(list(accumulate(file_counts.values(), initial=0)))
        partition_id = offsets[date_position - 1] + pmod(
            F.hash(*df.columns), offsets[date_position] - offsets[date_position - 1]
        )
        (
            df.repartitionById(sum(file_counts.values()), partition_id)
            .withColumn(_COMPACTION_RUN_COLUMN, lit(run_id))
            .sortWithinPartitions(date_column, _COMPACTION_RUN_COLUMN, sort_column)
            .write.mode("append")
            .option("maxRecordsPerFile", 0)
            .partitionBy(date_column, _COMPACTION_RUN_COLUMN)
            .parquet(self._packs.folder.path)
        )

    def _checksums(self, df: DataFrame) -> dict[date, list]:
        """Return the row count and the sum of row hashes for each date."""
        checksums_df = df.groupBy(self.batches.date_column).agg(
            F.count("*"), F.sum(to_wide_decimal(xxhash64(*df.columns)))
        )
        return {day: checksum for day, *checksum in checksums_df.collect()}


def _parse_folder_number(path: str) -> int:
    """Parse the batch or run ID from the name of a file's parent folder."""
    return int(path.split("/")[-2].partition("=")[2])


def _partition_relative_path(path: str) -> str:
    """Return a file's path relative to its date partition, which stays valid if the table is moved."""
    return "/".join(path.split("/")[-2:])
