"""Time travel over a job's datasets, and row-level diffs between commits.

Each commit retains the data it replaces, so an earlier version is the current state with later commits undone.
This is resolved from their commit records alone: no data is copied, and cost does not grow with older commits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyshelf.sinks.commits import CommitLog
from tallyshelf.sinks.dated import DatePartitionedTable
from tallyshelf.sinks.files import Folder


class VersionExpired(RuntimeError):
    """Raised when files needed by a version were replaced and have since been deleted."""


@dataclass(frozen=True)
class TableVersion:
    """The date-partitioned tables under a folder as of commit `number`. Version 0 precedes the first commit.

    Readers need no write access and never see any part of a later commit, even one interrupted between
    renames. If a commit moves files that a DataFrame has already listed, its next action fails.
    """

    log: CommitLog
    number: int

    @classmethod
    def of(cls, root: Folder, version: int | None = None) -> TableVersion:
        """Return the given version, defaulting to the latest fully committed one."""
        log = CommitLog(root)
        latest_version = log.version()
        if version is not None and not 0 <= version <= latest_version:
            raise ValueError(
                f"{root.path} has the versions 0 to {latest_version}, not {version}"
            )
        return cls(log, latest_version if version is None else version)

    def read(
        self,
        table: DatePartitionedTable,
        schema: StructType | str,
        days: Sequence[date] | None = None,
    ) -> DataFrame:
        """Read the columns in `schema` as of this version, optionally restricted to the given dates."""
        while True:
            days_by_source = self._places(table, days)
            dfs = [
                source.read_folders(
                    schema, [source.partition(day) for day in source_days]
                )
                for source, source_days in days_by_source.items()
            ]
            # Retry if a concurrent commit moved a partition during listing, as its new files may have been picked up.
            if days_by_source == self._places(table, days):
                return (
                    reduce(DataFrame.union, dfs)
                    if dfs
                    else table.read_folders(schema, [])
                )

    def changes_since(
        self,
        baseline: TableVersion,
        table: DatePartitionedTable,
        schema: StructType | str,
    ) -> DataFrame:
        """Return the distinct rows whose count differs from `baseline`, with the difference as `change`.

        Rows are compared on the columns in `schema` using null-safe equality. An updated row appears twice: its
        old values with -1 and its new values with 1. Only partitions written between the two versions are read.
        """
        min_version, max_version = sorted((baseline.number, self.number))
        days = sorted(
            {
                day
                for version in range(min_version + 1, max_version + 1)
                for day in self._dates_written(table, version)
            }
        )
        current_df = self.read(table, schema, days).withColumn("change", lit(1))
        baseline_df = baseline.read(table, schema, days).withColumn("change", lit(-1))
        diff_df = (
            current_df.union(baseline_df)
            .groupBy(current_df.columns[:-1])
            .agg(F.sum("change").alias("change"))
        )
        return diff_df.where("change != 0")

    def _places(
        self, table: DatePartitionedTable, days: Sequence[date] | None
    ) -> dict[DatePartitionedTable, list[date]]:
        """Group this version's dates by their current location: the live table or a commit's archive of replaced data."""
        live_days, next_version_by_day = set(table.dates()), {}
        for version in range(self.log.last_recorded(), self.number, -1):
            next_version_by_day |= dict.fromkeys(
                self._dates_written(table, version), version
            )
        requested_days = live_days.union(next_version_by_day) if days is None else days
        commit_records = {
            version: self.log.record(version)
            for version in set(next_version_by_day.values())
        }

        days_by_source = {}
        for day in sorted(set(requested_days)):
            if version := next_version_by_day.get(day):
                source = self._place_before(
                    table, day, version, commit_records[version]
                )
            else:
                source = table if day in live_days else None
            if source:
                days_by_source.setdefault(source, []).append(day)
        return days_by_source

    def _place_before(
        self, table: DatePartitionedTable, day: date, version: int, commit_record: dict
    ) -> DatePartitionedTable | None:
        """Return the table holding a partition's data from before the given commit, or None if it had no data."""
        root = self.log.root
        path = table.partition(day).relative_to(root)
        archived_table = replace(
            table, folder=self.log.replaced_by(version) / table.folder.relative_to(root)
        )
        is_pending = (
            not commit_record["paths"][path]
            or (root / commit_record["draft"] / path).exists()
        )
        is_still_live = (
            is_pending
            and not self.log.is_done(version)
            and table.partition(day).exists()
        )
        if archived_table.partition(day).exists():
            return archived_table
        if is_still_live:
            return table
        if path in commit_record.get("replaces", ()):
            raise VersionExpired(
                f"version {self.number} needs {archived_table.partition(day).path}"
            )
        return None

    def _dates_written(self, table: DatePartitionedTable, version: int) -> list[date]:
        prefix = f"{table.folder.relative_to(self.log.root)}/{table.date_column}="
        return table.dates_in(
            path
            for path in self.log.record(version)["paths"]
            if path.startswith(prefix)
        )
